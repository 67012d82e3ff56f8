"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. The work is done once for each distinct set:

1. Every set gets a MinHash signature, whose bands put similar sets into
   common buckets. The number of bands follows from the threshold and the
   chance of missing a pair that just reaches it.
2. Each bucket's members are compared with its first one. Buckets whose members
   are then still in several components are cut into blocks of bounded bytes, and
   every pair of blocks is compared in one go, which returns a single link for
   two components. A bucket of near copies thus never becomes a list of pairs,
   and no link between components is lost.
3. A pair's signatures are compared a slice at a time. The pair is dropped once
   the posterior probability that its similarity reaches the threshold is below
   the chosen miss probability.
4. Surviving pairs are confirmed on their full sets, and confirmed links are
   joined to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.common_keys import join_dealt
from cabstream.llm.components import connected_components
from cabstream.llm.stored import discard, extended_schema, store
from cabstream.llm.words import WordHasher, ascii_lower, mix, multipliers, text_chunks

ROWS = 5
SLICE = 25
BLOCK = 256
#: Bytes of shingle hashes in a block, on average; a longer set has a block to itself.
BLOCK_BYTES = 16 << 20
MISS = 1e-5
NO_WORDS = bytes(16)


def band_count(percent: int, miss: float = MISS) -> int:
    """The fewest bands of ``ROWS`` hashes that miss a pair at the threshold with at most chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** ROWS))) if percent < 100 else 1


def least_matches(hashes: int, percent: int, miss: float = MISS) -> int:
    """The fewest equal hashes out of ``hashes`` that leave a pair in play.

    Under a uniform prior the similarity's posterior is a beta distribution,
    and its tail beyond the threshold is a sum of binomial terms.
    """
    t, tail = percent / 100, 0.0
    for m in range(hashes + 1):
        tail += math.comb(hashes + 1, m) * t**m * (1 - t) ** (hashes + 1 - m)
        if tail >= miss:
            return m
    return hashes


def shingle_sets(column: pa.Array, words: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes; a text with fewer words is one shingle."""
    factors = multipliers(words, seed=2)
    for _, data, offsets in text_chunks(column):
        starts, _, hashes = hasher(data)
        first = np.searchsorted(starts, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled += hashes[k:k + len(rolled)] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def set_id(shingles: np.ndarray) -> bytes:
    """A 128-bit name for a set; the empty set's is all zeros."""
    if not len(shingles):
        return NO_WORDS
    sums = [mix(shingles * f).sum() for f in multipliers(2, seed=3)]
    return np.array(sums, np.uint64).tobytes()


def _signatures(sets: list[np.ndarray], factors: np.ndarray) -> list[bytes]:
    """The least value of each hash function over each set; none for empty sets."""
    out = [b""] * len(sets)
    rows = [i for i, s in enumerate(sets) if len(s)]
    if not rows:
        return out
    values = np.concatenate([sets[i] for i in rows])
    starts = np.cumsum([0, *(len(sets[i]) for i in rows[:-1])])
    found = np.empty((len(rows), len(factors)), np.uint32)
    scratch = np.empty_like(values)
    for k, factor in enumerate(factors):
        np.multiply(values, factor, out=scratch)
        found[:, k] = np.minimum.reduceat(scratch, starts) >> np.uint64(32)
    for i, signature in zip(rows, found, strict=True):
        out[i] = signature.tobytes()
    return out


def _grouped(sets: Iterator[np.ndarray], size: int = 1 << 15) -> Iterator[list[np.ndarray]]:
    group, held = [], 0
    for s in sets:
        group.append(s)
        held += len(s) + 1
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _described(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature) of every row of (doc_id, text)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, factors = WordHasher(fold=ascii_lower()), multipliers(ROWS * bands, seed=4)
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for sets in _grouped(shingle_sets(batch.column(1), words, hasher)):
                sizes += map(len, sets)
                ids += map(set_id, sets)
                signatures += _signatures(sets, factors)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, set_id binary, signature binary")


def _buckets(classes: DataFrame, bands: int) -> DataFrame:
    """(key, band, node, size, first) of every set that shares a band with another; first is the bucket's smallest node."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(ROWS, seed=5)
        for batch in batches:
            signatures = _matrix(batch.column(1)).reshape(batch.num_rows, bands, ROWS).astype(np.uint64)
            keys = mix((signatures * factors).sum(axis=2) + np.arange(bands, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(bands, dtype=np.int32), batch.num_rows)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), bands))], ["key", "band", "node"])

    keys = classes.select("node", "signature").mapInArrow(cut, "key bigint, band int, node bigint")
    shared = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    return keys.join(shared, "key")


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(len(signatures), -1)


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (a, b) whose signatures, compared slice by slice, never make the threshold improbable."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = _matrix(batch.column(2)), _matrix(batch.column(3))
            alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
            for start in range(0, left.shape[1], SLICE):
                stop = min(start + SLICE, left.shape[1])
                equal[alive] += (left[alive, start:stop] == right[alive, start:stop]).sum(axis=1)
                if stop not in least:
                    least[stop] = least_matches(stop, percent, miss)
                alive = alive[equal[alive] >= least[stop]]
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(alive)) for i in (0, 1)], ["a", "b"])

    signature = classes.select("node", "signature")
    both = (pairs.join(signature.toDF("a", "left"), "a").join(signature.toDF("b", "right"), "b")
            .select("a", "b", "left", "right"))
    return both.mapInArrow(compare, "a bigint, b bigint")


def _full_sets(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the ``needed`` (node, set_id, doc_id), hashed anew from the texts of their documents."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=ascii_lower())
        for batch in batches:
            for sets in _grouped(shingle_sets(batch.column(0), words, hasher), 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, sets), pa.binary()), pa.array((s.tobytes() for s in sets), pa.binary())],
                    ["set_id", "shingles"])

    ids = needed.select(F.col("doc_id").alias("wanted")).distinct()
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    found = texts.mapInArrow(gather, "set_id binary, shingles binary")
    return found.join(needed.select("node", "set_id"), "set_id").select("node", "shingles").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair), percent)
                    for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return both.mapInArrow(confirm, "a bigint, b bigint")


def _components(docs: DataFrame, rows: DataFrame, words: int, bands: int, percent: int, miss: float) -> tuple[DataFrame, DataFrame]:
    """The distinct sets (set_id, doc_id, signature, n_shingles, copies, node), and the component of each node that has a link."""
    size = 8 * (rows.agg(F.sum("n_shingles")).first()[0] or 0)
    classes = store(rows.where("n_shingles > 0").groupBy("set_id")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
                         F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "near-duplicates", size)
    members = store(_buckets(classes, bands), "near-duplicates", size)

    pairs = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    likely = store(_plausible(pairs, classes, percent, miss), "near-duplicates", size)
    ends = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    sets = store(_full_sets(docs, classes.join(ends, "node"), words), "near-duplicates", size)
    links = store(_confirmed(likely, sets, percent), "near-duplicates", size)
    labels = connected_components(links)
    discard(likely, sets, links)

    open_members = store(_unsettled(members, labels), "near-duplicates", size)
    more = classes.join(open_members.select("node").distinct(), "node")
    sets = store(_full_sets(docs, more, words), "near-duplicates", size)
    across = store(_across_blocks(open_members, classes, sets, percent, miss), "near-duplicates", size)
    discard(open_members, sets, members)
    if not across.isEmpty():
        parts = labels
        labels = connected_components(parts.toDF("a", "b").unionByName(across))
        discard(parts)
    discard(across)
    return classes, labels


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, any more) whose texts are near copies of one another.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Texts are linked when ``percent`` of the union of their sets of
    ``words``-word shingles is shared. Returns for each row doc_id, set_id,
    n_shingles, component_id (the smallest doc_id of its group, nulls aside) and
    first (true for the rows with the doc_id and set that stand for the group).

    A null text or one without words has no shingles and is alone in its group.
    Rows may repeat, and so may ids: each row is judged by its own text.
    """
    docs = docs.select("doc_id", "text")
    bands = band_count(percent, miss)
    rows = store(_described(docs, words, bands), "near-duplicates")
    classes, labels = _components(docs, rows, words, bands, percent, miss)

    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("set_id").alias("set_id"))
    linked = classes.drop("signature", "n_shingles").join(labels, "node")
    leaders = store(linked.groupBy("component").agg(F.min(order).alias("leader"), F.count("*").alias("copies")), "near-duplicates")
    sets = join_dealt(linked.withColumnRenamed("copies", "n"), leaders, "component", "node").select(
        "set_id", F.col("n").alias("copies"), F.col("leader.doc_id").alias("component_id"), F.col("leader.set_id").alias("leading"))
    alone = classes.join(labels, "node", "left_anti").select(
        "set_id", "copies", F.col("doc_id").alias("component_id"), F.col("set_id").alias("leading"))
    named = store(sets.unionByName(alone), "near-duplicates")
    discard(leaders)

    wordless = F.col("n_shingles") == 0
    rows = rows.select("doc_id", "set_id", "n_shingles", F.when(~wordless, F.col("set_id")).alias("set"))
    return join_dealt(rows, named.withColumnRenamed("set_id", "set"), "set", "doc_id").select(
        "doc_id", "set_id", "n_shingles",
        F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (wordless | (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("set_id") == F.col("leading")))).alias("first"))


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their component, of the buckets that still hold more than one component.

    The bucket's first member is left out, since all others were compared with it.
    """
    placed = members.where("size > 2").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.where("node <> first").join(mixed, "key", "left_semi")


def _across_blocks(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Confirmed links (a, b) between components that share a bucket, at least one for any two that have some."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}
        for batch in batches:
            found = [link for band, left, right, same in zip(*batch.columns, strict=True)
                     for link in _links_between(band.as_py(), left.values, right.values, same.as_py(), percent, miss, least)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    weighed = members.join(classes.select("node", "n_shingles"), "node")
    weights = weighed.groupBy("key").agg((8 * F.sum("n_shingles")).alias("bytes"))
    parts = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES))
    member = F.struct("node", "component", "signature", "shingles")
    blocks = (members.join(weights, "key").withColumn("part", F.pmod(F.xxhash64("node"), parts))
              .join(classes.select("node", "signature"), "node").join(sets, "node")
              .groupBy("key", "band", "part").agg(F.collect_list(member).alias("members")))
    paired = (blocks.join(blocks.select("key", F.col("part").alias("other"), F.col("members").alias("others")), "key")
              .where("part <= other").select("band", "members", "others", (F.col("part") == F.col("other")).alias("same")))
    return paired.mapInArrow(compare, "a bigint, b bigint")


def _links_between(band: int, left: pa.StructArray, right: pa.StructArray, same: bool,
                   percent: int, miss: float, least: dict[int, int]) -> Iterator[tuple[int, int]]:
    """One confirmed link for each two components with a similar pair across two blocks of a bucket.

    A pair that also shares an earlier band is left to that band's bucket.
    """
    nodes, components = ([x.field(i).to_numpy() for x in (left, right)] for i in (0, 1))
    signatures = [_matrix(x.field(2)) for x in (left, right)]
    apart = components[0][:, None] != components[1]
    a, b = np.nonzero(np.triu(apart, 1) if same else apart)
    equal = np.zeros(len(a), np.int64)
    for start in range(0, signatures[0].shape[1], SLICE):
        match = signatures[0][a, start:start + SLICE] == signatures[1][b, start:start + SLICE]
        equal += match.sum(axis=1)
        stop = start + match.shape[1]
        if stop not in least:
            least[stop] = least_matches(stop, percent, miss)
        earlier = match.reshape(len(a), match.shape[1] // ROWS, ROWS).all(axis=2)[:, :max(0, band - start // ROWS)].any(axis=1)
        going = (equal >= least[stop]) & ~earlier
        a, b, equal = a[going], b[going], equal[going]
    (a_rows, a), (b_rows, b) = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True)
    sets = [[np.frombuffer(s.as_buffer(), np.uint64) for s in x.field(3).take(pa.array(rows))]
            for x, rows in ((left, a_rows), (right, b_rows))]
    common = _common(*sets)[a, b]
    sizes = [np.array([len(s) for s in side], np.int64) for side in sets]
    similar = 100 * common >= percent * (sizes[0][a] + sizes[1][b] - common) if len(a) else np.zeros(0, bool)
    x, y = a_rows[a[similar]], b_rows[b[similar]]
    joined = np.sort(np.stack([components[0][x], components[1][y]], axis=1), axis=1)
    _, one = np.unique(joined, axis=0, return_index=True)
    return zip(nodes[0][x[one]].tolist(), nodes[1][y[one]].tolist(), strict=True)


def _common(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right.

    Hashes found on both sides become columns of 0 and 1, of which ``width`` at a time are multiplied.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    if not left or not right:
        return counts
    flat = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(*flat)
    places = []
    for values, row in zip(flat, rows, strict=True):
        column = np.searchsorted(shared, values)
        found = column < len(shared)
        found[found] = shared[column[found]] == values[found]
        order = np.argsort(column[found], kind="stable")
        places.append((row[found][order], column[found][order]))
    for start in range(0, len(shared), width):
        tables = []
        for side, (row, column) in zip((left, right), places, strict=True):
            here = slice(*np.searchsorted(column, [start, start + width]))
            table = np.zeros((len(side), min(width, len(shared) - start)), np.float32)
            table[row[here], column[here] - start] = 1
            tables.append(table)
        counts += (tables[0] @ tables[1].T).astype(np.int64)
    return counts


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Keep one row of each group of near copies, with all its columns.

    Rows without words all stay. ``docs`` needs doc_id and text and may have any more columns.
    """
    tag = "set_id"
    while tag in docs.columns:
        tag += "_"

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=ascii_lower())
        for batch in batches:
            ids = [set_id(s) for s in shingle_sets(batch.column("text"), words, hasher)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, tag])

    first = (near_duplicate_groups(docs, words, percent, miss).where("first")
             .select(F.col("doc_id").alias("first_id"), F.col("set_id").alias("first_set")).distinct())
    tagged = docs.mapInArrow(name, extended_schema(docs, f"{tag} binary"))
    kept = tagged.join(first, tagged["doc_id"].eqNullSafe(first["first_id"]) & (tagged[tag] == first["first_set"]), "left_semi")
    apart = tag + "_row"
    return (kept.withColumn(apart, F.when(F.col(tag) == F.lit(NO_WORDS), F.monotonically_increasing_id()))
            .dropDuplicates(["doc_id", tag, apart]).drop(tag, apart))
