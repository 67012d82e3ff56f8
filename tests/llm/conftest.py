import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of (doc_id, text, lang, source) from short tuples."""
    def build(*rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows], "doc_id bigint, text string, lang string, source string")

    return build
