"""The tree of shared beginnings of conversations, with what reusing them would save.

Conversations with the same turns so far share a node. Each turn is an id, and
conversations are dealt to tasks by range of their ids, so that nearly every node
lies within one block of neighbours. A block is a padded matrix of ids: sorted,
its rows show where each column, or one before it, changes, which is where nodes
start, and sums between those places give the figures of every depth. Only nodes
on the edge of a block can go on in the next; these few are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabstream.llm.stored import store

#: Most cells of a block's matrix, unless one conversation alone is longer.
CELLS = 1 << 21
#: Fills the matrix behind a conversation's end; smaller than every turn's id.
_PAD = -(1 << 63)
#: Ids of conversations with equal turns are joined in stretches of so many bits, which then pass through one hash.
_STRETCH = 12
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_FIGURES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_NODES = f"{_FIGURES}, size bigint, key binary, parent_key binary"


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as (conv_id, path, sizes): two 64-bit hashes and the UTF-8 bytes of the text for each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = [F.greatest(h, F.lit(_PAD + 1)) for h in (F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text))]
    rows = turns.select("conv_id", F.struct("turn", ids[0].alias("high"), ids[1].alias("low"), F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id"), allowMissingColumns=True)
    gathered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return gathered.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.expr("flatten(transform(turns, t -> array(t.high, t.low)))").alias("path"),
                           F.col("turns.size").alias("sizes"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each group of equal conversations, whose stretches follow each other."""
    group, conv, count, digest = None, None, 0, None

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n", "ends"])

    for batch in batches:
        done = []
        for high, low, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "conv_id", "n", "ids"))):
            if (high, low) == group:
                count += n
                digest.update(f",{ids}".encode())
                continue
            if group is not None:
                done.append((conv, count, digest.hexdigest()))
            group, conv, count, digest = (high, low), first, n, hashlib.sha256(ids.encode())
        yield row(*zip(*done)) if done else row([], [], [])
    if group is not None:
        yield row([conv], [count], [digest.hexdigest()])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row for each different conversation: its smallest conv_id, path, sizes, n (how many are equal) and a hash of all their ids."""
    keyed = paths.select("conv_id", F.xxhash64("path").alias("high"), F.xxhash64(F.lit(1), "path").alias("low"))
    stretches = keyed.groupBy("high", "low", F.shiftright("conv_id", _STRETCH).alias("stretch")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    groups = stretches.repartition("high", "low").sortWithinPartitions("high", "low", "stretch").mapInArrow(
        _hash_ends, "conv_id bigint, n bigint, ends string")
    return paths.join(groups, "conv_id")


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.Table]:
    """Neighbouring rows whose padded matrix has at most so many cells."""
    parts, rows, longest = [], 0, 0
    for batch in batches:
        start = 0
        for i, length in enumerate(pc.list_value_length(batch.column("sizes")).to_pylist()):
            longest = max(longest, length)
            if rows and (rows + 1) * longest > cells:
                yield pa.Table.from_batches([*parts, batch.slice(start, i - start)])
                parts, rows, longest, start = [], 0, length, i
            rows += 1
        parts.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(parts)


def _prefix_keys(turns: np.ndarray) -> np.ndarray:
    """A 128-bit key of every beginning of a conversation, from the empty one on."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for turn in (b"", *(t.tobytes() for t in turns)):
        running.update(turn)
        keys.append(running.digest())
    return np.array(keys, object)


def block_nodes(block: pa.Table) -> dict[str, np.ndarray]:
    """All nodes of a block of different conversations, in columns.

    Nodes that hold the block's first or last row have a key, as they may go on in other blocks. Their n_children,
    n_leaves and saved_tokens leave out themselves and other such nodes, and children of theirs name them by parent_key.
    """
    lengths = pc.list_value_length(block.column("sizes")).to_numpy()
    rows, depth = len(lengths), int(lengths.max())
    inside = np.arange(depth) < lengths[:, None]
    matrix, size = np.full((rows, depth, 2), _PAD), np.zeros((rows, depth), np.int64)
    matrix[inside] = block.column("path").combine_chunks().flatten().to_numpy().reshape(-1, 2)
    size[inside] = block.column("sizes").combine_chunks().flatten().to_numpy()
    order = np.lexsort(matrix.reshape(rows, -1).T[::-1]) if depth else np.arange(rows)
    matrix, size, inside, lengths = matrix[order], size[order], inside[order], lengths[order]
    n, conv, ends = (block.column(c).to_numpy()[order] for c in ("n", "conv_id", "ends"))
    change = np.ones((rows, depth), bool)
    change[1:] = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
    edge_keys = [_prefix_keys(matrix[r, :lengths[r]]) for r in (0, -1)]

    def level(d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, smallest conv_id, and key if on the edge, of each stretch of rows with the same first d turns; and which are nodes."""
        starts = np.flatnonzero(change[:, d - 1]) if d else np.zeros(1, int)
        real = inside[starts, d - 1] if d else np.ones(1, bool)
        keys = np.full(len(starts), None, object)
        for stretch, of_row in ((-1, edge_keys[1]), (0, edge_keys[0])):
            if real[stretch]:
                keys[stretch] = of_row[d]
        return starts, np.minimum.reduceat(conv, starts), keys, real

    children, leaves, saved = (np.zeros(rows, np.int64) for _ in range(3))
    columns, here = [], level(depth)
    for d in range(depth, -1, -1):
        starts, first, keys, real = here
        above = level(d - 1) if d else None
        total, n_children = np.add.reduceat(n, starts), np.add.reduceat(children, starts)
        text = size[starts, d - 1] if d else np.zeros(1, np.int64)
        whole = real & np.equal(keys, None)
        leaves[starts[whole]] += n_children[whole] == 0
        saved[starts[whole]] += (total[whole] - 1) * text[whole]
        up = np.searchsorted(above[0], starts, "right") - 1 if d else np.zeros(1, int)
        parent_key = above[2][up] if d else np.full(1, None, object)
        parent = np.where(np.equal(parent_key, None), above[1][up], None) if d else np.full(1, None, object)
        columns.append([x[real] for x in (
            first, np.full(len(starts), d), parent, total, n_children, np.add.reduceat(leaves, starts), np.add.reduceat(saved, starts),
            np.where(lengths[starts] == d, ends[starts], _NO_ENDS), text, keys, parent_key)])
        children[:] = 0
        children[starts[whole]] = 1
        here = above
    names = [field.split()[0] for field in _NODES.split(", ")]
    return dict(zip(names, (np.concatenate(c) for c in zip(*columns, strict=True)), strict=True))


def _nodes(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, cells):
        nodes = block_nodes(block)
        kinds = {"ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.int64())) for k, v in nodes.items()], list(nodes))


def _join_edges(rows: list[Row]) -> list[dict]:
    """Put nodes together that lie on the edges of several blocks.

    Their sums hold all other nodes below; what the edge nodes themselves add goes up from the deepest on.
    """
    merged: dict[bytes, dict] = {}
    for r in rows:
        node = merged.setdefault(bytes(r.key), {**r.asDict(), "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
        node["conv_id"] = min(node["conv_id"], r.conv_id)
        for figure in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[figure] += r[figure]
        if r.ends_sha256 != _NO_ENDS:
            node["ends_sha256"] = r.ends_sha256
    edge_leaves, edge_saved = Counter(), Counter()
    for key, node in sorted(merged.items(), key=lambda m: -m[1]["depth"]):
        edge_leaves[key] += node["n_children"] == 0
        edge_saved[key] += (node["n_convs"] - 1) * node["size"]
        node["n_leaves"] += edge_leaves[key]
        node["saved_tokens"] += edge_saved[key]
        if node["depth"]:
            above = bytes(node["parent_key"])
            merged[above]["n_children"] += 1
            edge_leaves[above] += edge_leaves[key]
            edge_saved[above] += edge_saved[key]
    for node in merged.values():
        node["parent_conv_id"] = merged[bytes(node["parent_key"])]["conv_id"] if node["depth"] else None
    return list(merged.values())


def turn_trie(turns: DataFrame, everyone: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """All nodes of the tree of ``turns``, which needs conv_id (a whole number), turn, role and text.

    A node stands for the conversations, its members, that begin with the same d turns; the root, of depth 0, for
    all. Turns go by number, null first, and by a hash where numbers are equal; a null role or text is empty.
    ``everyone`` may list, as conv_id, conversations that have no turns. Rows without conv_id are left out, and
    without conversations there is no root.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without children at
    or below), saved_tokens (bytes of text that need not be read again if each node at or below is read once) and
    ends_sha256 (SHA-256 of the comma-joined ids of members that end here). The driver puts together at most two
    nodes for each block and depth. A conversation's ids, 24 bytes a turn, have to fit in a task.
    """
    paths = store(conversation_paths(turns, everyone), "turn-paths")
    ranged = distinct_paths(paths).repartitionByRange("path").sortWithinPartitions("path")
    nodes = store(ranged.mapInArrow(partial(_nodes, cells=cells), _NODES), "turn-nodes")
    spark = turns.sparkSession
    edges = spark.createDataFrame(_join_edges(nodes.where(F.col("key").isNotNull()).collect()), nodes.schema)
    names = F.broadcast(edges.select(F.col("key").alias("edge"), F.col("conv_id").alias("edge_conv_id")))
    whole = nodes.where(F.col("key").isNull()).join(names, F.col("parent_key") == F.col("edge"), "left")
    whole = whole.withColumn("parent_conv_id", F.coalesce("edge_conv_id", "parent_conv_id"))
    columns = [field.split()[0] for field in _FIGURES.split(", ")]
    return whole.select(*columns).unionByName(edges.select(*columns))
