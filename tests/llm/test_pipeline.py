"""The whole preparation on texts made up for the test: what goes, what changes, and that the tokens hold all that stays."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cabstream.llm.jobs import TOKENIZER


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rng, rows, labels = random.Random(12), [], []
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randrange(3, 9))) for _ in range(600)]
    for i in range(600):
        text, toxic = rng.choices(vocabulary, k=rng.randrange(20, 90)), i % 6 == 0
        if toxic:
            text[rng.randrange(len(text))] = "grobzzle"
        rows.append((i, " ".join(text), "en", ("books", "web")[i % 2], None))
        if i % 5:
            labels.append((i, int(toxic)))
    long = " ".join(rng.choices(vocabulary, k=6000))
    rows += [(1000 + i, f"{rows[1][1]} {'x' * (i % 2)}", "en", "web", None) for i in range(9)]
    rows += [(2000, f"{rows[2][1]} Write to jo.doe@mail.example soon.", "en", "web", None), (2001, long, "de", "books", None),
             (2002, None, None, None, None), (2003, "", "en", None, 0)]
    out = f"{scratch}/pipeline"
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages_in_a_row(spark, folder):
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in after.items()}
    assert {i for i in range(600) if i not in ids["toxicity"]} == set(range(0, 600, 6))
    copies = {1, *range(1000, 1009)}
    assert len(ids["near duplicates"] & copies) == 1 and ids["toxicity"] - ids["near duplicates"] < copies | {2, 2000, 2002, 2003}
    assert not any("jo.doe@mail.example" in (r.text or "") for r in after["personal data"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    pieces = {}
    for r in after["packing"]:
        pieces.setdefault((r.doc_id, r.piece), []).append(np.frombuffer(r.ids, "<u4").tolist())
    texts = {r.doc_id: r.text for r in after["mixing"] if sum(x.doc_id == r.doc_id for x in after["mixing"]) == 1}
    for doc, text in texts.items():
        found = [i for piece in range(99) for i in pieces.get((doc, piece), [[]])[0]]
        assert found[-1] == 0 and tokenizer.decode(found[:-1], skip_special_tokens=False) == (text or "")
    assert 2001 in ids["packing"] and len(texts) > 50
