"""Quality rules whose thresholds follow each language and source.

Fixed rules drop texts that are too short or mostly repetition. The others are
relative: a quantile sketch of every measure is kept for each language and
source, and a document fails when it lies well beyond the tails of its own group.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import store

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REACH = 3.0
#: Relative measures, each with the share of a group that lies in either tail, and the least room beyond a tail.
#: Repetition is rare in good text and mild where it occurs, so its tails are thin.
MEASURES = {
    "symbols_per_word": (0.15, 0.01),
    "duplicate_line_share": (0.05, 0.1),
    "repeated_word_share": (0.05, 0.02),
    "word_length": (0.15, 0.1),
}


def _repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice, from the windows sorted by hash and place."""
    twice = F.filter(windows, lambda x, i: (
        ((i > 0) & (F.get(windows, i - 1)["h"] == x["h"])) | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False))))
    places = F.array_sort(F.transform(twice, lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(places, start, lambda a, i: F.struct(
        (a["n"] + F.lit(3) - F.greatest(F.lit(0), a["end"] - i)).alias("n"), (i + 3).alias("end")), lambda a: a["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row.

    Words are runs of characters other than ASCII white space. A null text has none.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    words = docs.select("doc_id", "lang", "source", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                        F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
                        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                        lines.alias("lines"))
    last = F.size("words") - 3
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))))
    sorted_windows = words.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), F.sort_array(windows).alias("windows"))
    return sorted_windows.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("bigint")).drop("windows")


def _ratios(measures: DataFrame) -> DataFrame:
    """Add the relative measures. Symbols have their own, so they do not count for the length of words."""
    words = F.greatest("n_words", F.lit(1))
    return measures.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "word_length": (F.col("word_chars") - F.col("n_symbols")) / words,
    })


def group_limits(ratios: DataFrame, reach: float = REACH) -> DataFrame:
    """For each language and source, the range of every measure that counts as ordinary.

    Quantiles come from mergeable sketches: each task sketches its own rows, and
    only the sketches are moved. On either side, the range reaches ``reach`` times
    the distance from the median to the tail beyond the tail.
    """
    sketches = ratios.where("n_words > 0").groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(F.col(m), 400).alias(m) for m in MEASURES))
    limits = []
    for m, (tail, least) in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (tail, 0.5, 1 - tail))
        limits += [(low - F.greatest(reach * (middle - low), F.lit(least))).alias(f"{m}_low"),
                   (high + F.greatest(reach * (high - middle), F.lit(least))).alias(f"{m}_high")]
    return sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, reach: float = REACH) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``docs`` needs doc_id, text, lang and source; null languages and sources are
    groups like any other. Adds base_failed (under ``min_words`` words, or more
    than ``max_repeated_percent`` of them in repeated three-word windows), failed
    (the relative measures outside the group's range) and kept (neither).
    """
    measures = store(text_measures(docs), "text-measures")
    ratios = _ratios(measures)
    limits = group_limits(ratios, reach)
    joined = ratios.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = F.filter(F.array(*(F.when(~F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(m)) for m in MEASURES)),
                      lambda x: x.isNotNull())
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return joined.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), failed.alias("failed"), (~base & (F.size(failed) == 0)).alias("kept"))
