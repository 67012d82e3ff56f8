"""Drop long lines that many documents share from all documents but one.

Lines are compared by a 128-bit hash. The hashes are dealt to tasks by range and
sorted by document and position, so that each task streams over the documents
that hold a line, the last of which keeps it. What comes out is a keep bitmap for
each document that loses lines, compressed to runs; texts are not moved for it.
The few most common lines, any of which could fill a task, are counted by
partial sums instead. Everything is done by built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.llm.stored import store

WHITE_SPACE = " \t\n\x0b\f\r"
#: A line of at least so many characters, in at least so many documents, is dropped from all but one.
SHORTEST, FEWEST = 40, 5
#: Lines counted by partial sums: all that could make up more than a thousandth of the table are among them.
COMMON = 1000
#: A run that reaches the end of its text has this length.
TO_THE_END = (1 << 31) - 1


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Document, version of its text, position and hash of each line that is long enough.

    White space at both ends and the case of A-Z don't count.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"), split_lines(F.col("text")).alias("lines"))
    lines = texts.select("doc_id", "version", F.posexplode("lines").alias("line", "words"))
    bare = lines.withColumn("words", F.btrim("words", F.lit(WHITE_SPACE))).where(F.length("words") >= shortest)
    key = F.translate("words", string.ascii_uppercase, string.ascii_lowercase)
    return bare.select("doc_id", "version", "line", F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Which lines stay, for each document that loses any.

    ``docs`` needs doc_id and text. Rows with the same doc_id are one document; those without one lose nothing
    and are no document that holds a line. Returns doc_id, version (xxhash64 of the text, which tells apart several
    texts with one doc_id), n_dropped and keep: runs of kept lines by start, from 0, and length.
    """
    lines = store(_hashed_lines(docs, shortest), "hashed-lines")
    top = F.expr(f"approx_top_k(high, {COMMON}, {20 * COMMON})")
    common = F.broadcast(lines.agg(top.alias("top")).select(F.explode("top.item").alias("high")))

    often = lines.join(common, "high", "left_semi")
    holders = (often.groupBy("high", "low").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
               .where(F.col("documents") >= fewest).select("high", "low", "keeper"))
    often = often.join(F.broadcast(holders), ["high", "low"]).where(F.col("doc_id") < F.col("keeper"))

    same = Window.partitionBy("high", "low")
    streamed = (lines.join(common, "high", "left_anti").repartitionByRange("high", "low")
                .sortWithinPartitions("high", "low", F.desc("doc_id"), "line")
                .withColumn("nth", F.dense_rank().over(same.orderBy(F.desc("doc_id"))))
                .withColumn("documents", F.max("nth").over(same)))
    rest = streamed.where((F.col("nth") > 1) & (F.col("documents") >= fewest))

    columns = ["doc_id", "version", "line"]
    dropped = often.select(*columns).unionByName(rest.select(*columns)).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set("line")).alias("dropped"))
    runs = F.expr(f"zip_with(concat(array(-1), dropped), concat(dropped, array({TO_THE_END})), "
                  "(a, b) -> struct(a + 1 as start, b - a - 1 as length))")
    return dropped.select("doc_id", "version", F.size("dropped").cast("bigint").alias("n_dropped"),
                          F.filter(runs, lambda run: run["length"] > 0).alias("keep"))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Apply the keep bitmaps: all columns of ``docs`` with the text that stays, then n_lines (before) and n_dropped.

    A null text stays null and counts as one line. Columns of ``docs`` that are
    called n_lines or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    bitmaps = keep_bitmaps(docs, shortest, fewest).select(F.struct("doc_id", "version").alias("of"), "n_dropped", "keep")
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    joined = whole.join(bitmaps, F.struct(F.col("doc.doc_id"), F.xxhash64("doc.text").alias("version")) == F.col("of"), "left")
    lines = split_lines(F.col("doc.text"))
    # An array of one, so that the text is split once and not again for each run.
    kept = F.transform(F.array(lines), lambda own: F.array_join(F.flatten(F.transform(
        "keep", lambda run: F.slice(own, run["start"] + 1, run["length"]))), "\n"))[0]
    text = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(kept)
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns),
                         F.size(lines).cast("bigint").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
