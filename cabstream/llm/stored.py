"""Intermediate tables in the cluster's shared checkpoint folder.

A stored table cuts the lineage: a lost executor costs a reread, not a
recomputation, and later steps see the same rows however often they run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cabstream.config import job_dir

#: Bytes of data for each file of a table whose size is known beforehand.
PARTITION = 32 << 20


def store(df: DataFrame, name: str, size: int | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Given its rough ``size`` in bytes, a small table gets few files, though at
    least four for each core, rather than one for every shuffle partition.
    ``compression`` names a Parquet codec other than the session's.
    """
    spark = df.sparkSession
    if size is not None:
        df = df.coalesce(max(4 * spark.sparkContext.defaultParallelism, math.ceil(size / PARTITION)))
    path = job_dir(spark, name)
    df.write.parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_path = path
    return table


def discard(*tables: DataFrame | None) -> None:
    """Delete the files of tables that :func:`store` wrote, once nothing reads them any more."""
    for table in tables:
        path = getattr(table, "_stored_path", None)
        if path is None:
            continue
        spark = table.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        table._stored_path = None


def extended_schema(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the fields that ``more`` spells out."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
