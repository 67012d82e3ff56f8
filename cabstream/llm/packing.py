"""Pack tokenised documents into training sequences of fixed length.

Pieces are placed by the sum-of-squares rule: each goes to the sequence that
leaves the squared numbers of open sequences for each remaining gap smallest in
total. That keeps gaps of all sizes in stock, so later pieces find a fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import extended_schema, store
from cabstream.llm.tokens import text_encoder

CAPACITY = 2048
END = 0
#: Pieces packed together; each group leaves at most a few sequences partly filled.
GROUP = 50_000
_NEVER = np.int64(1) << 60


def token_pieces(docs: DataFrame, model: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document, closed by id 0, in pieces of at most ``capacity``.

    ``docs`` needs doc_id and text; a null text is empty. ``model`` is the
    tokenizer file's content. Only longer documents are cut, and then all pieces
    but the first are full. Returns (doc_id, piece, start, length, ids), where
    ids are little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = np.array([*encode(text or ""), END], "<u4")
                    start, end = 0, len(ids) % capacity or capacity
                    while start < len(ids):
                        out.append((row, start, ids[start:end].tobytes()))
                        start, end = end, end + capacity
                rows = [o[0] for o in out]
                pieces = np.arange(len(rows)) - np.searchsorted(rows, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array([o[1] for o in out], pa.int64()),
                     pa.array([len(o[2]) // 4 for o in out], pa.int64()), pa.array([o[2] for o in out], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def place_pieces(lengths: Iterable[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and its offset there, placing pieces in the given order."""
    gaps = np.zeros(capacity + 1, np.int64)
    open_: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, made = [], [], 0
    for length in lengths:
        if length < capacity:
            # Change of the sum of squares for a sequence with each gap that fits; full sequences don't count.
            change = 2 * (gaps[:capacity - length] - gaps[length:capacity]) + 2
            change[0] = 1 - 2 * gaps[length]
            change[gaps[length:capacity] == 0] = _NEVER
            best = int(change.argmin())
            if change[best] <= 2 * gaps[capacity - length] + 1:
                gap = best + length
                sequence = open_[gap].pop()
                gaps[gap] -= 1
            else:
                gap, sequence, made = capacity, made, made + 1
        else:
            gap, sequence, made = capacity, made, made + 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
        if gap > length:
            gaps[gap - length] += 1
            open_[gap - length].append(sequence)
    return sequences, offsets


def packing_order(lengths: np.ndarray, lots: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Pieces over half the capacity from the longest down, then the middle ones as drawn, then short ones from the longest down.

    The rule works on the mixed middle; the short pieces at the end fill what gaps remain.
    """
    long, short = lengths > capacity // 2, lengths <= capacity // 16
    stage = np.where(long, 0, np.where(short, 2, 1))
    return np.lexsort((lots, np.where(stage == 1, 0, -lengths), stage))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Place pieces, which may carry any columns besides length, in sequences of ``capacity``.

    Adds sequence_id and offset. Pieces are dealt at random to groups of about
    ``group``, which are packed side by side; a sequence has pieces of one group
    only. ``pieces`` is read twice, so it should be a stored table.
    """
    groups = max(1, round(pieces.count() / group))
    lot, of = (next(n for n in (name + "_" * i for i in range(len(pieces.columns) + 1)) if n not in pieces.columns) for name in ("lot", "of"))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        order = packing_order(lengths, table.column(lot).to_numpy(), capacity)
        sequences, offsets = place_pieces(lengths[order].tolist(), capacity)
        first = table.column(of)[0].as_py() << 32
        placed = table.take(pa.array(order)).drop_columns([lot, of])
        return placed.append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first)).append_column(
            "offset", pa.array(offsets, pa.int64()))

    lots = pieces.withColumn(lot, F.xxhash64(*pieces.columns))
    schema = extended_schema(pieces, "sequence_id bigint, offset bigint")
    return lots.withColumn(of, F.pmod(F.xxhash64(F.lit(1), lot), F.lit(groups))).groupBy(of).applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, model: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack documents: token_pieces with a checksum of the ids, and their places.

    Without ``keep_ids``, the ids are left out and only their checksum stays. With them, pieces are placed by their
    length alone and the ids are joined to their places afterwards, so no group has to hold them.
    """
    pieces = token_pieces(docs, model, capacity).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        return pack_pieces(store(pieces.drop("ids"), "token-pieces"), capacity)
    stored = store(pieces.withColumn("number", F.monotonically_increasing_id()), "token-pieces", compression="zstd")
    places = pack_pieces(stored.select("number", "length"), capacity).drop("length")
    return stored.join(places, "number").drop("number")
