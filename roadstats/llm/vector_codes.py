"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

All arithmetic is exact. Components become integers, and distances are compared as
integers, so the codes don't depend on the order of rows, on partitions or on the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors whose distances to all entries are held in memory at a time.
BLOCK = 4096


def limbs_of(values: np.ndarray, width: int) -> tuple[list[np.ndarray], int]:
    """Split integers into limbs, the lowest first, and tell the bits of a limb.

    Limbs are so short that a dot product of ``width`` of them stays below 2^53, where
    float64 is exact. All but the last are never negative.
    """
    bits = (53 - int(width).bit_length()) // 2
    limbs, rest = [], values
    while True:
        if not rest.size or (-(1 << bits) <= rest.min() and rest.max() < 1 << bits):
            return [*limbs, rest.astype(float)], bits
        limbs.append((rest & ((1 << bits) - 1)).astype(float))
        rest = rest >> bits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two int64 matrices, by float64 matrix products of their limbs."""
    left, bits = limbs_of(a, a.shape[1])
    right, _ = limbs_of(b, b.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each vector, the first of equally near ones, and its squared distance."""
    # The vector's own square is the same for every entry and is added at the end.
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(vectors, entries)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(vectors)), index] + (vectors * vectors).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Integer ``entries`` by part, entry and position within the part, and the ``scale`` of components."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def whole_numbers(self, batch: pa.Array) -> np.ndarray:
        """Vectors as whole numbers, by row, part and position."""
        parts, _, width = self.entries.shape
        values = np.floor(batch.flatten().to_numpy(zero_copy_only=False).astype(float) * self.scale)
        # Two vectors differ by at most twice this in a component, so squared distances fit 63 bits.
        if values.size and abs(values).max() > 2.0 ** 30 / self.dimensions ** 0.5:
            raise ValueError("a vector's components are too large for exact distances")
        return values.astype(np.int64).reshape(-1, parts, width)

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance to it, by row and part."""
        found = [nearest(vectors[:, part], self.entries[part]) for part in range(len(self.entries))]
        return np.stack([index for index, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def usable_vectors(vectors: DataFrame, vector_column: str, parts: int) -> tuple[DataFrame, int]:
    """The rows whose vector can be compressed, and the vectors' dimensions.

    A vector that is null or holds a null or non-finite component is left out. So is one
    whose length isn't the commonest length that divides into ``parts``.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vector_column).isNotNull() & finite)
    length = F.size(vector_column)
    lengths = whole.where((length > 0) & (length % parts == 0)).groupBy(length.alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = first["length"] if first else 0
    return whole.where((length == dimensions) & (length > 0)), dimensions


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks | None:
    """Learn one codebook for each of ``parts`` equal consecutive parts of the vectors.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the
    vectors with the smallest ids; each round assigns all vectors and replaces every entry by
    the mean of its parts, rounded down. An entry without parts stays. Rows without an id
    start a codebook only if the others are too few. None if there is no vector to learn from.

    Each task adds up its own vectors by entry, so what is shuffled and collected depends
    on the size of the codebooks and not on the number of vectors.
    """
    usable, dimensions = usable_vectors(vectors, vector_column, parts)
    if not dimensions:
        return None
    width = dimensions // parts
    start = usable.select(vector_column).orderBy(F.col(id_column).asc_nulls_last(), vector_column).limit(entries)
    books = Codebooks(np.zeros((parts, 1, width), np.int64), scale)
    first = books.whole_numbers(pa.array([row[0] for row in start.collect()], pa.list_(pa.float64())))
    books = Codebooks(first.transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds):
        totals = part_totals(usable.select(vector_column), books)
        means = books.entries.copy()
        for row in totals.collect():
            means[row["part"], row["entry"]] = np.array(row[3:], np.int64) // row["n"]
        books = Codebooks(means, scale)
    return books


def part_totals(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """How many parts each codebook entry is nearest to (``n``), and their sum at each position."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = books.whole_numbers(batch.column(0).slice(start, BLOCK))
                place = (books.codes(block)[0] + np.arange(parts) * entries).ravel()
                order = np.argsort(place, kind="stable")
                used, first = np.unique(place[order], return_index=True)
                total[used] += np.add.reduceat(block.reshape(-1, width)[order], first) if len(used) else 0
                count += np.bincount(place, minlength=parts * entries)
        used = np.flatnonzero(count)
        columns = [used // entries, used % entries, count[used], *total[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    positions = [f"p{i}" for i in range(width)]
    names = ["part", "entry", "n", *positions]
    sums = vectors.mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    return sums.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]])


def vector_code(vector: Column, books: Codebooks) -> Column:
    """A struct of the vector's ``codes``, one for each part, and the ``error``, its squared distance to them."""
    @F.arrow_udf("codes array<int>, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, errors = [np.empty((0, len(books.entries)), int)], [np.empty(0, np.int64)]
            for start in range(0, len(batch), BLOCK):
                index, distance = books.codes(books.whole_numbers(batch.slice(start, BLOCK)))
                codes.append(index)
                errors.append(distance.sum(axis=1))
            flat = np.concatenate(codes)
            offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel().astype(np.int32)))
            yield pa.StructArray.from_arrays([listed, pa.array(np.concatenate(errors))], ["codes", "error"])

    return encode(vector)


def compress_vectors(vectors: DataFrame, books: Codebooks | None, vector_column: str = "embedding") -> DataFrame:
    """Code every vector that fits the codebooks.

    Returns all columns of ``vectors`` and a struct ``vector_code`` with ``codes`` and
    ``error``; an input column of that name is replaced. Rows that can't be compressed are
    left out (see ``usable_vectors``), and without codebooks all are. Repeated rows are
    coded alike.
    """
    columns = [c for c in vectors.columns if c != "vector_code"]
    if books is None:
        empty = F.lit(None).cast("struct<codes:array<int>,error:bigint>")
        return vectors.limit(0).select(*columns, empty.alias("vector_code"))
    usable, _ = usable_vectors(vectors, vector_column, len(books.entries))
    return usable.where(F.size(vector_column) == books.dimensions).select(
        *columns, vector_code(F.col(vector_column), books).alias("vector_code"))
