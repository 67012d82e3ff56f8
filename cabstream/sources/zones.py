"""The zone dimension: reading the zone file and replacing the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.schemas import ZONE_FILE_SCHEMA

ZONE_RENAMES = {"locationid": "location_id", "borough": "borough", "zone": "zone",
                "service_zone": "service_zone"}


def normalize_zones(raw: DataFrame) -> DataFrame:
    """Rename the header columns to lower case; values are kept byte for byte."""
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(f"`{by_lower['locationid']}`").cast("int").alias("location_id"),
        *[F.col(f"`{by_lower[k]}`").cast("string").alias(v)
          for k, v in ZONE_RENAMES.items() if k != "locationid"],
    )


def scan_zone_parquet(spark: SparkSession, path: str) -> DataFrame:
    return normalize_zones(spark.read.parquet(path))


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed zone CSV. 'NA' and 'N/A' stay strings; only empty fields are null."""
    raw = spark.read.csv(path, header=True, schema=ZONE_FILE_SCHEMA, enforceSchema=False,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         nullValue=None, emptyValue="")
    return normalize_zones(raw)


def replace_table(df: DataFrame, target: str) -> None:
    """Write ``df`` as the whole content of ``target``, replacing earlier loads."""
    df.write.mode("overwrite").parquet(target)


def load_zone_dimension(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the zone file into the dimension table, replacing it whole, and read it back."""
    zones = scan_zone_csv(spark, source) if source.endswith(".csv") else scan_zone_parquet(spark, source)
    replace_table(zones, target)
    return spark.read.parquet(target)
