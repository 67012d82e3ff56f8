"""Mix the sources of a corpus to target weights, dealt evenly over output shards.

A source's documents are put in a fixed random order by a hash. The mix takes
the source as a whole as often as its target allows, and then the start of that
order until the target is met. The order is cut into blocks, a splitting tree
deals the drawn blocks to shards, and each shard is put in random order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
DIGIT = 10
CELLS = 1 << DIGIT
DIGITS = 6
#: Words of a shard that one task sorts and writes.
PART = 20_000_000

Source = str | None


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(sizes: dict[Source, int], weights: dict[Source, float], total: float, most: float = 2.0) -> dict[Source, float]:
    """Targets that share ``total`` by weight, none above ``most`` times its source's size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    targets: dict[Source, float] = {}
    left, open_ = float(total), dict(weights)
    while open_:
        scale = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * scale > most * sizes[s]]
        if not full:
            return targets | {s: w * scale for s, w in open_.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split each source's number of blocks among shards of equal block counts; one row for each shard.

    The shards are halved again and again. Each half's share of every source is
    a multivariate hypergeometric draw, as if all blocks had been shuffled together.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([deal(drawn, left, rng), deal(quotas - drawn, shards - left, rng)])


def _prefix(place: Column, digits: int) -> Column:
    """The first ``digits`` digits, of 10 bits each, of a document's place in its source's order."""
    return F.shiftrightunsigned(place, 64 - DIGIT * digits)


def _ends(rows: DataFrame, first: dict[Source, dict[int, tuple[int, int]]], rest: dict[Source, int]) -> dict[Source, tuple[int, int, int, int]]:
    """Where each source's last pass ends: digits, prefix, words still taken there and words there.

    Looks one digit deeper into the cell in which the pass ends, until that cell
    is one document. Only the sums of that cell's parts come to the driver.
    """
    spark, ends, cells, digits = rows.sparkSession, {}, first, 1
    while True:
        for source, parts in cells.items():
            left = rest[source]
            for prefix in sorted(parts):
                words, documents = parts[prefix]
                if words > left:
                    break
                left -= words
            ends[source] = (digits, prefix, left, words, documents)
            rest = rest | {source: left}
        deeper = [(s, ends[s][1]) for s in cells if ends[s][4] > 1 and ends[s][2] and digits < DIGITS]
        if not deeper:
            return {s: e[:4] for s, e in ends.items()}
        into = spark.createDataFrame(deeper, "of string, at bigint")
        found = (rows.join(F.broadcast(into), rows["source"].eqNullSafe(into["of"]) & (_prefix(rows["place"], digits) == into["at"]))
                 .groupBy("source", _prefix(F.col("place"), digits + 1).alias("cell"))
                 .agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect())
        cells, digits = {s: {} for s, _ in deeper}, digits + 1
        for r in found:
            cells[r.source][r.cell] = (r.words, r.documents)


def plan_mix(docs: DataFrame, weigh, share: float = 1.5, most: float = 2.0, shards: int = 64, seed: int = 7) -> DataFrame:
    """What a mix takes of every document.

    ``docs`` needs doc_id, text and source. ``weigh`` turns the list of sources,
    by code point with null last, into their weights; all sources together get
    ``share`` times the corpus's words. Returns (doc, size, source_size, target,
    takes): doc holds all given columns, and takes lists the words taken and
    their shard, once for each time that the document is drawn. A document is
    taken whole but for one in each source, whose start fills up the target.
    Documents without words give nothing and have no takes. The driver holds at
    most 1,024 sums for each source; sources are few, since each needs a weight.
    """
    return _planned(docs, weigh, share, most, shards, seed)[0]


def _planned(docs: DataFrame, weigh, share: float, most: float, shards: int, seed: int) -> tuple[DataFrame, float]:
    """The plan and how many words it takes."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs["source"].cast("string").alias("source"),
                       word_count(docs["text"]).alias("size"),
                       F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("place"))
    slim = rows.select("source", "size", "place").where("size > 0")
    cells: dict[Source, dict[int, tuple[int, int]]] = {}
    for r in slim.groupBy("source", _prefix(F.col("place"), 1).alias("cell")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents")).collect():
        cells.setdefault(r.source, {})[r.cell] = (r.words, r.documents)
    sources = sorted(cells, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(w for w, _ in cells[s].values()) for s in sources}
    everyone = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    weights = dict(zip(everyone, weigh(everyone), strict=True))
    targets = share_out(sizes, {s: weights[s] for s in sources}, share * sum(sizes.values()), most) if sources else {}

    targets = {s: float(t) for s, t in targets.items()}
    passes = {s: divmod(round(targets[s]), sizes[s]) for s in sources}
    ends = _ends(slim, cells, {s: rest for s, (_, rest) in passes.items()})
    table = _dealt(sources, sizes, cells, passes, ends, shards, seed)
    plan = spark.createDataFrame(
        [(s, cell, sizes[s], targets[s], passes[s][0], *ends[s], drawn) for s, cell, drawn in table]
        + [(s, -1, sizes.get(s, 0), targets.get(s, 0.0), 0, 1, 0, 0, 1, []) for s in everyone],
        "of string, cell bigint, source_size bigint, target double, passes int, digits int, prefix bigint, cut bigint, within bigint, shards array<int>")
    here = F.when(F.col("size") > 0, _prefix(F.col("place"), 1)).otherwise(F.lit(-1))
    joined = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & (here == F.col("cell")), "left")
    at = F.expr(f"shiftrightunsigned(place, 64 - {DIGIT} * digits)")
    last = (F.when(at < F.col("prefix"), F.col("size"))
            .when(at == F.col("prefix"), F.expr("size * cut div within")).otherwise(F.lit(0)).cast("bigint"))
    takes = F.expr("filter(transform(shards, (s, i) -> struct(if(i < passes, size, last) as words, s as shard, i as pass)), x -> x.words > 0)")
    return joined.withColumn("last", last).select("doc", "size", "place", "source_size", "target", takes.alias("takes")), sum(targets.values())


def _dealt(sources, sizes, cells, passes, ends, shards, seed) -> list[tuple[Source, int, list[int]]]:
    """For every source and cell, the shard of each pass that draws it."""
    if not sources:
        return []
    rng, largest = np.random.default_rng(seed), max(sizes.values())
    draws = []
    for s in sources:
        blocks = max(1, round(CELLS * sizes[s] / largest))
        of_cell = {c: c * blocks // CELLS for c in cells[s]}
        whole, rest = passes[s]
        end = ends[s][1] >> (DIGIT * (ends[s][0] - 1))
        drawn = [(p, b) for p in range(whole) for b in sorted(set(of_cell.values()))]
        drawn += [(whole, b) for b in sorted({b for c, b in of_cell.items() if rest and c <= end})]
        draws.append((of_cell, [drawn[i] for i in rng.permutation(len(drawn))]))
    quotas = deal(np.array([len(d) for _, d in draws]), shards, rng)
    table = []
    for k, (s, (of_cell, drawn)) in enumerate(zip(sources, draws, strict=True)):
        shard = dict(zip(drawn, np.repeat(np.arange(shards), quotas[:, k]).tolist(), strict=True))
        for cell, block in of_cell.items():
            table.append((s, cell, [shard[p, block] for p in range(passes[s][0] + 1) if (p, block) in shard]))
    return table


def mix_sources(docs: DataFrame, weigh, share: float = 1.5, most: float = 2.0, shards: int = 64, seed: int = 7) -> DataFrame:
    """The mix itself: all columns of ``docs``, a row for each time that a document is drawn.

    Rows lie shard by shard, in random order within each. A shard of more than
    ``PART`` words is written in several parts, to which its documents go at
    random, so a task's share does not grow with the corpus. The one document of a
    source that only fills up its target keeps its first words. Null and empty
    texts have no words, so the mix has none of them.
    """
    plan, words = _planned(docs, weigh, share, most, shards, seed)
    parts = max(1, math.ceil(words / shards / PART))
    part = F.pmod(F.xxhash64(F.lit(seed), "place", "take.pass"), F.lit(parts))
    drawn = plan.select("doc", "size", "place", F.explode("takes").alias("take")).withColumn("part", part)
    piece = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
    start = F.array_join(F.slice(F.regexp_extract_all(F.col("doc.text"), F.lit(piece), F.lit(0)), 1, F.col("take.words").cast("int")), "")
    text = F.when(F.col("take.words") < F.col("size"), start).otherwise(F.col("doc.text"))
    return (drawn.repartition(shards * parts, "take.shard", "part").sortWithinPartitions("take.shard", "part", F.xxhash64("place", "take.pass"))
            .select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns)))


def in_turns(sources: list[Source]) -> list[float]:
    """Weights 3, 1, 2, repeating."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]
