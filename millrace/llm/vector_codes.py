"""Compressing vectors to a few bytes: the nearest codebook entry of each of their parts.

Components become integers, so every distance and mean is exact and runs agree everywhere.

1.  Vectors are kept in chunks.  For each part, a chunk holds its points along a Hilbert curve
    in flat blocks of near neighbours, with every block's box (smallest and largest components)
    and sums.
2.  A round compares boxes with entries first: an entry is left out if another one is nearer
    everywhere in a block's box.  A block left with one entry adds its stored sums; the others'
    points are compared with their block's short list.
3.  Between rounds only sums and counts per entry reach the driver, whose number the codebooks
    set and not the vectors.

Defined cases: vectors that are null, that hold a null, non-finite or oversized component
(beyond ``LARGEST``), or whose length is no multiple of the number of parts or differs from that
of the first kept vector, are left out.  Rows may repeat and ids may be null (they come last).
With fewer vectors than entries, each gives an entry.  No vectors give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.keyed import look_up
from millrace.session import shared_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Components up to this size have exact 64-bit distances.
LARGEST = 1 << 18
CHUNK_ROWS = 16_384
BLOCK_ROWS = 32
#: The Hilbert curve runs through at most so many leading axes, with at most so many bits each.
CURVE_AXES, CURVE_BITS = 15, 8
#: What a chunk holds of its parts, and how wide the integers are.
STORED = {"points": np.int32, "rows": np.int32, "boxes": np.int64}


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (rows) along a Hilbert curve through their box."""
    axes = points[:, :CURVE_AXES].T
    bits = min(CURVE_BITS, 62 // len(axes))
    low = axes.min(axis=1, keepdims=True)
    width = np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    cells = (axes - low) * ((1 << bits) - 1) // width
    # From the coarsest bit down, turn each cell's finer bits into the curve's own frame.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(len(cells)):
            upper = cells[axis] >> bit & 1 == 1
            swap = np.where(upper, 0, (cells[0] ^ cells[axis]) & finer)
            cells[0] ^= np.where(upper, finer, swap)
            cells[axis] ^= swap
    np.bitwise_xor.accumulate(cells, axis=0, out=cells)
    flips = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(cells[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    cells ^= flips
    key = np.zeros_like(cells[0])
    for bit in range(bits - 1, -1, -1):
        for axis in cells:
            key = key << 1 | axis >> bit & 1
    return np.argsort(key, kind="stable")


def short_lists(boxes: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point of each block (rows).

    Every entry is held against the one nearest to the box's middle.  How much farther that one
    is changes evenly along each axis, so its greatest value stands at a corner of the box.
    """
    low, high = boxes[:, 0], boxes[:, 1]
    middle = book[(((low + high)[:, None] - 2 * book) ** 2).sum(axis=2).argmin(axis=1)]
    slope = 2 * (book - middle[:, None])
    farther = np.maximum(low[:, None] * slope, high[:, None] * slope).sum(axis=2) + (middle ** 2).sum(axis=1)[:, None] - (book ** 2).sum(axis=1)
    return farther >= 0


class Part:
    """One part of a chunk's vectors: points in curve order, their rows, and blocks."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, boxes: np.ndarray):
        self.points, self.rows, self.boxes = points, rows, boxes

    @classmethod
    def of(cls, points: np.ndarray) -> Part:
        rows = hilbert_order(points)
        points = points[rows]
        begins = np.arange(0, len(points), BLOCK_ROWS)
        boxes = np.stack([f.reduceat(points, begins) for f in (np.minimum, np.maximum, np.add)], axis=1)
        return cls(points, rows, boxes)

    def assign(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per point its nearest entry, the lowest of equals; per block whether all its points
        have the same because no other entry was near."""
        candidates = short_lists(self.boxes, book)
        alone = candidates.sum(axis=1) == 1
        first = candidates.argmax(axis=1)
        nearest = np.repeat(first, BLOCK_ROWS)[:len(self.points)]
        for block in np.flatnonzero(~alone):
            at = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            entries = np.flatnonzero(candidates[block])
            away = self.points[at, None] - book[entries]
            nearest[at] = entries[np.einsum("ped,ped->pe", away, away).argmin(axis=1)]
        return nearest, alone, first

    def totals(self, book: np.ndarray) -> np.ndarray:
        """Per entry, the number of its points and their sums."""
        nearest, alone, first = self.assign(book)
        total = np.zeros((len(book), 1 + self.points.shape[1]), np.int64)
        total[:, 0] = np.bincount(nearest, minlength=len(book))
        np.add.at(total[:, 1:], first[alone], self.boxes[alone, 2])
        mixed = ~np.repeat(alone, BLOCK_ROWS)[:len(nearest)]
        np.add.at(total[:, 1:], nearest[mixed], self.points[mixed])
        return total


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % PARTS == 0) & sound, F.lit(False))


def _integers(vectors: pa.Array, length: int) -> np.ndarray:
    """Scaled components as an array (parts, vectors, components of a part)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2)


def _chunks(kept: DataFrame, length: int) -> DataFrame:
    """Vectors in chunks of rows: ``ids``, ``labels``, and the parts' points, rows and boxes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def chunk(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            column = lambda name: table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0)
            parts = [Part.of(points) for points in _integers(column("vector"), length)]
            flat = [pa.array([np.stack([getattr(part, name) for part in parts]).astype(kind).tobytes()], pa.binary()) for name, kind in STORED.items()]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), column(name)) for name in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*lists, *flat], ["ids", "labels", *STORED])

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                for at in range(0, size - size % CHUNK_ROWS, CHUNK_ROWS):
                    yield chunk(table.slice(at, CHUNK_ROWS))
                held = table.slice(size - size % CHUNK_ROWS).to_batches()
                size %= CHUNK_ROWS
        if size:
            yield chunk(pa.Table.from_batches(held))

    schema = T.StructType([T.StructField("ids", T.ArrayType(kept.schema["vec_id"].dataType)), T.StructField("labels", T.ArrayType(kept.schema["label"].dataType)),
                           *(T.StructField(name, T.BinaryType()) for name in STORED)])
    return kept.mapInArrow(pack, schema)


def _parts(batch: pa.RecordBatch, row: int, size: int) -> list[Part]:
    """The parts of the chunk that a batch holds at ``row``; ``size`` components each."""
    points, rows, boxes = (np.frombuffer(batch[name][row].as_buffer(), kind).astype(np.int64).reshape(PARTS, -1, *shape)
                           for (name, kind), shape in zip(STORED.items(), ((size,), (), (3, size))))
    return [Part(*part) for part in zip(points, rows, boxes)]


def _next_books(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry moves to its points' mean."""
    size = books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, books.shape[1], 1 + size), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                total += np.stack([part.totals(book) for part, book in zip(_parts(batch, row, size), books)])
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "total"])

    total = np.zeros((PARTS, books.shape[1], 1 + size), np.int64)
    for row in chunks.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        total.flat[row[0]] = row[1]
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)


def _coded(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector."""
    size = books.shape[2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = batch["ids"][row].values, batch["labels"][row].values
                codes, errors = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for place, (part, book) in enumerate(zip(_parts(batch, row, size), books)):
                    nearest = part.assign(book)[0]
                    codes[part.rows, place] = nearest
                    errors[part.rows] += ((part.points - book[nearest]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                texts = [text[at:at + 2 * PARTS] for at in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    schema = T.StructType([T.StructField("vec_id", chunks.schema["ids"].dataType.elementType), T.StructField("label", chunks.schema["labels"].dataType.elementType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(code, schema)


def compress(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) they refer to.

    Rows hold ``vec_id``, ``label``, ``code`` (two hex digits per part), ``error`` (squared
    distance from the decoded vector) and ``label_error``, the sum over rows with that label.
    """
    shared_dir(vectors.sparkSession)
    kept = vectors.select("vec_id", "label", F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    in_order = (F.asc_nulls_last("vec_id"), F.col("vector"))
    first = kept.orderBy(*in_order).first()
    length = len(first["vector"]) if first else PARTS
    kept = kept.where(F.size("vector") == length)
    seeds = [row["vector"] for row in kept.select("vec_id", "vector").orderBy(*in_order).limit(ENTRIES).collect()]
    books = _integers(pa.array(seeds, pa.list_(pa.float64())), length)
    chunks = _chunks(kept, length).checkpoint()
    for _ in range(ROUNDS):
        books = _next_books(chunks, books)
    coded = _coded(chunks, books).checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return look_up(coded, by_label, "label"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
