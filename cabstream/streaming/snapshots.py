"""Versioned tables that streaming jobs write and anyone may read meanwhile.

After micro-batch ``N`` a job writes its named Parquet parts to a fresh folder
and then adds a marker for version ``N``. Readers take the newest marked
folder, so they never see a half-written version. A replayed batch ``N`` writes
an equal version again, so replays change nothing, and every write cuts the
lineage, so plans stay short however long the stream runs.

Markers are empty files, a thousand to a folder. Finding the newest lists two
folders, however many versions there have been.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

State = dict[str, DataFrame]
Step = Callable[[State | None, DataFrame, int], State]

MARKERS_PER_FOLDER = 1000


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none if it is missing."""
    files, target = file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(target)) if files.exists(target) else []


class SnapshotStore:
    """Numbered versions of a small set of named tables under ``root``.

    Parts named in ``appended`` are not replaced per version but grow: each
    batch's rows go to ``<root>/<part>/batch_id=<N>``, overwritten whole when
    batch N is replayed, and readers see the batches up to the newest commit.

    Versions are never removed, so a reader may hold one for any time. Old ones
    can go by the storage's own expiry rules once no reader needs them.
    """

    def __init__(self, spark: SparkSession, root: str, appended: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        self.appended = appended

    def _newest(self, before: int | None = None) -> tuple[int, str] | None:
        """Number and folder of the newest version, or of the newest below ``before``."""
        for group in reversed(folder_names(self.spark, self.log)):
            if before is not None and int(group) * MARKERS_PER_FOLDER >= before:
                continue
            for marker in reversed(folder_names(self.spark, f"{self.log}/{group}")):
                version, folder = marker.split(".")
                if before is None or int(version) < before:
                    return int(version), f"{self.root}/{folder}"
        return None

    def latest_version(self) -> int | None:
        found = self._newest()
        return None if found is None else found[0]

    def versions_after(self, version: int) -> dict[int, str]:
        """Folders of all versions above ``version``, each once, oldest first."""
        found = {}
        for group in folder_names(self.spark, self.log):
            if (int(group) + 1) * MARKERS_PER_FOLDER > version:
                for marker in folder_names(self.spark, f"{self.log}/{group}"):
                    number, folder = marker.split(".")
                    if int(number) > version:
                        found[int(number)] = f"{self.root}/{folder}"
        return found

    def appended_rows(self, name: str, schema: str) -> DataFrame:
        """All committed rows of the appended part ``name``, with their ``batch_id``; none before the first commit."""
        schema = f"{schema}, batch_id bigint"
        version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows.where(F.col("batch_id") <= F.lit(version))

    def read(self, before: int | None = None) -> State | None:
        """The named parts of the newest version (below ``before``), or None if there is none."""
        found = self._newest(before)
        return None if found is None else _PartReader(self.spark, found[1])

    def commit(self, version: int, parts: State) -> str:
        """Write ``parts`` as version ``version`` and make it visible."""
        folder = f"v{version:012d}-{uuid.uuid4().hex}"
        for name, df in parts.items():
            if name in self.appended:
                (df.withColumn("batch_id", F.lit(int(version)).cast("long")).write
                 .mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{self.root}/{name}"))
            else:
                df.write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        marker = f"{self.log}/{version // MARKERS_PER_FOLDER:09d}/{version:012d}.{folder}"
        files, target = file_system(self.spark, marker)
        files.create(target, True).close()
        return f"{self.root}/{folder}"


class _PartReader(dict):
    """Lazily opened parts of one committed version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__()
        self.spark = spark
        self.path = path

    def __missing__(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.path}/{name}")
        self[name] = df
        return df


def each_batch(rows: DataFrame, write: Callable[[DataFrame, int], object], checkpoint: str, mode: str = "append",
               trigger: dict | None = None) -> StreamingQuery:
    """Call ``write(batch, batch_id)`` for every micro-batch of ``rows``; by default, drain what is there and stop."""
    return (rows.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def maintain(source: DataFrame, store: SnapshotStore, step: Step, checkpoint: str, trigger: dict | None = None,
             prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run ``step(previous_state, batch, batch_id)`` per micro-batch and commit its result.

    ``prepare`` (such as decoding) runs on each micro-batch first, and the
    result is cached for the step, which usually reads it more than once (a
    maximum, then a filter or merge).
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = (batch if prepare is None else prepare(batch)).persist()
        try:
            store.commit(batch_id, step(store.read(before=batch_id), batch, batch_id))
        finally:
            batch.unpersist()

    return each_batch(source, fold, checkpoint, trigger=trigger)


class RunningView:
    """A batch view over everything a stream has brought so far, for views that aggregate.

    Spark's own streaming aggregation holds the running sums, counts and maxima
    in its state store and carries them over restarts. After each micro-batch
    the view's rows, few beside its input, are stored as a new version.
    """

    def __init__(self, spark: SparkSession, root: str, view: Callable[[DataFrame], DataFrame], empty: DataFrame):
        self.view = view
        self.empty = empty
        self.root = root
        self.store = SnapshotStore(spark, f"{root}/rows")

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return each_batch(self.view(source), lambda rows, batch_id: self.store.commit(batch_id, {"rows": rows.repartition(1)}),
                          f"{self.root}/checkpoint", "complete", trigger)

    def rows(self) -> DataFrame:
        """The view as of the newest micro-batch, or over no input before the first."""
        state = self.store.read()
        return self.view(self.empty) if state is None else state["rows"]


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
