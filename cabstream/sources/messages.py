"""The trip topic: encoding trips as JSON messages, publishing, and decoding.

The topic is a Kafka topic in production. Offline, a folder of Parquet files
with the Kafka record columns (partition, offset, timestamp, value) stands in
for it, so the same decoding serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstream.functions.json import (
    field, is_one_object, json_object, kind_of, plain_object_pattern, trimmed_text, typed, utf8_text)
from cabstream.functions.time import epoch_ms_to_ntz, ntz_to_epoch_ms
from cabstream.schemas import MESSAGE_SCHEMA, TRIP_COLUMNS
from cabstream.sources.tables import stream_glob

# Key spelling of the trip producer, in schema order.
SOURCE_KEYS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]

TOPIC_PARTITIONS = 8
# The most that a micro-batch reads unless the caller says otherwise.
BATCH_MESSAGES, BATCH_BYTES = 200_000_000, 64 << 30


def encode_trip_json(raw: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """One message per trip row: a JSON object keyed by the source column names.

    Times become epoch milliseconds (wall time read as UTC). Nulls are written
    as JSON null, as are NaN and infinities, which JSON does not have. Messages are unkeyed; ``partition`` spreads them round-robin.
    """
    fields = []
    for name, dtype in raw.dtypes:
        col = F.col(f"`{name}`")
        if dtype.startswith("timestamp"):
            col = ntz_to_epoch_ms(col.cast("timestamp_ntz") if dtype == "timestamp_ntz" else col)
        elif dtype in ("double", "float"):
            col = F.when(~F.isnan(col) & (F.abs(col) < float("inf")), col)
        fields.append(col.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    part = F.pmod(F.monotonically_increasing_id(), F.lit(partitions)).cast("int")
    return raw.select(part.alias("partition"), value.alias("value"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Append messages to the topic, or to its Parquet stand-in folder."""
    if fmt == "kafka":
        (messages.select(F.col("partition"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
        return
    stamped = messages.select(
        "partition",
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    stamped.write.mode("append").parquet(target)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The stored topic as a table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a stream from its earliest message.

    With ``fmt="kafka"`` this subscribes with ``startingOffsets=earliest``; the
    default reads the Parquet stand-in folder, whose existing files are
    likewise all included. Micro-batches are bounded, so that a job which starts
    late does not take the whole topic at once; ``options`` may set other bounds.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(BATCH_MESSAGES), **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load().select(
            "partition", "offset", "timestamp", "value")
    bounds = {} if {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(options or {}) else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**bounds, **(options or {})).parquet(stream_glob(path))


def _wire_type(dtype: T.DataType) -> T.DataType:
    """How a field travels in the JSON: times as epoch milliseconds."""
    return T.LongType() if isinstance(dtype, T.TimestampNTZType) else dtype


# Producer key spelling with the JSON type of each key.
FAST_SCHEMA = T.StructType([T.StructField(key, _wire_type(dtype), True)
                            for key, (_, dtype) in zip(SOURCE_KEYS, TRIP_COLUMNS)])
# Messages as the producer writes them, with its one key beyond the trip schema.
PLAIN_MESSAGE = plain_object_pattern({f.name: f.dataType for f in FAST_SCHEMA} | {"cbd_congestion_fee": T.DoubleType()})


# The same keys with a value of any type.
NAMED_SCHEMA = T.StructType([T.StructField(key, T.VariantType(), True) for key in SOURCE_KEYS])


def _from_wire(value: Column, dtype: T.DataType) -> Column:
    return epoch_ms_to_ntz(value) if isinstance(dtype, T.TimestampNTZType) else value


def decode_objects(texts: DataFrame, keep: tuple[str, ...], filtered: bool = False) -> DataFrame:
    """Typed trip columns from those trimmed payloads ``_text`` that are one JSON object.

    Messages as the producer writes them are told by one pattern and read by one
    typed parse. Only others are checked and decoded field by field through
    VARIANT, which keeps each value's JSON type and matches keys ignoring case.
    VARIANT takes no object that repeats a key. Where one is found, perhaps under a
    key that does not matter, only the wanted keys are read, as the producer spells them.
    """
    text = F.col("_text")
    plain = text.rlike(PLAIN_MESSAGE)
    fast, obj = F.from_json(text, FAST_SCHEMA), json_object(text)
    if filtered:
        # Filters on generated columns stay above the generator, so none of them repeats the parse.
        as_fast = F.struct(fast.alias("_fast"), F.lit(None).cast("map<string,variant>").alias("_obj"))
        as_obj = F.struct(F.lit(None).cast(FAST_SCHEMA).alias("_fast"), obj.alias("_obj"))
        read = texts.select(*keep, "_text", F.inline(F.when(plain, F.array(as_fast)).when(is_one_object(text), F.array(as_obj))))
    else:
        read = texts.where(plain | is_one_object(text)).select(
            *keep, "_text", F.when(plain, fast).alias("_fast"), F.when(~plain, obj).alias("_obj"))
    neither = F.col("_fast").isNull() & F.col("_obj").isNull()
    read = read.select(*keep, "_fast", "_obj", F.when(neither, F.from_json(text, NAMED_SCHEMA)).alias("_named"))
    cols = []
    for key, (name, dtype) in zip(SOURCE_KEYS, TRIP_COLUMNS):
        value = F.coalesce(field(F.col("_obj"), name), F.col(f"_named.`{key}`"))
        cols.append(F.when(F.col("_fast").isNotNull(), _from_wire(F.col(f"_fast.`{key}`"), dtype))
                    .otherwise(typed(value, kind_of(value), dtype)).alias(name))
    return read.select(*keep, *cols)


def decode_trip_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), filtered: bool = False) -> DataFrame:
    """Typed trips from messages whose payload is exactly one JSON object.

    Works on a batch or a streaming DataFrame. Other payloads are skipped;
    ``trip_message_rejects`` keeps them. ``keep`` names message columns carried
    in front of the 19 trip columns.

    Set ``filtered`` if the trips are then filtered, joined or windowed by trip
    columns. Spark copies the expression of a column into every filter on it, null
    checks of join keys included, and would parse each message several times. With
    ``filtered`` it parses each once. The rows are the same.
    """
    texts = messages.select(*keep, trimmed_text(utf8_text(F.col("value"))).alias("_text"))
    return decode_objects(texts, keep, filtered)


def reject_trip_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not exactly one JSON object, with the payload as text."""
    texts = messages.select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("value"))
    trimmed = trimmed_text(F.col("value"))
    return texts.where(F.coalesce(~(trimmed.rlike(PLAIN_MESSAGE) | is_one_object(trimmed)), F.lit(True)))


def split_trip_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outcomes of decoding; every message lands in exactly one of them."""
    return decode_trip_messages(messages), reject_trip_messages(messages)
