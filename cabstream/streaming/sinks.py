"""Keyed targets: rows are only ever appended, and the newest row of a key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.streaming.snapshots import SnapshotStore

DEMO_COLUMNS = ["seq_id", "user_id", "user_name"]


def latest_by_key(rows: DataFrame, key: str = "seq_id", version: str = "row_seq",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, as a keyed
    replacing target eventually holds. ``max_by`` aggregates partially per
    partition, so a key holding a large share of rows is no hot spot."""
    columns = columns or [c for c in DEMO_COLUMNS if c != key]
    latest = F.max_by(F.struct(*columns), F.col(version))
    return rows.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


class KeyedTarget:
    """A table with one row for each key, fed by appends.

    An append costs what its own rows cost, however large the table is. Reading
    merges the compacted table with the appends since. ``compact``, run now and
    then, writes that merge as a new version in ranges of the keys; readers
    switch to it in one step and those of the old version go on undisturbed.
    ``version`` names the column that tells which row of a key is the newest. A
    table whose columns are all keys needs none.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], version: str | None = None):
        self.empty = spark.createDataFrame([], schema)
        self.keys = keys
        self.version = version
        self.log = SnapshotStore(spark, f"{root}/appended")
        self.compacted = SnapshotStore(spark, f"{root}/compacted")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a numbered batch; the same number again replaces them."""
        self.log.commit(batch, {"rows": rows.select(*self.empty.columns)})

    def appended(self, after: int = -1) -> DataFrame:
        """All rows of the batches above ``after``, as they were appended."""
        folders = self.log.versions_after(after).values()
        if not folders:
            return self.empty
        return self.empty.sparkSession.read.schema(self.empty.schema).parquet(*(f"{f}/rows" for f in folders))

    def read(self) -> DataFrame:
        """The newest row of each key."""
        base = self.compacted.latest_version()
        if base is None:
            return self._newest(self.appended())
        rows = self.compacted.read(before=base + 1)["rows"]
        return rows if self.log.latest_version() == base else self._newest(rows.unionByName(self.appended(base)))

    def compact(self) -> None:
        """Store what ``read`` gives, up to the newest append."""
        newest = self.log.latest_version()
        if newest is not None and newest != self.compacted.latest_version():
            self.compacted.commit(newest, {"rows": self.read().repartitionByRange(*self.keys)})

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.empty.columns if c not in self.keys]
        if not others:
            return rows.distinct()
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.col(self.version)).alias("_row"))
        return newest.select(*(c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in self.empty.columns))
