"""Vectors as a few bytes each, with codebooks that are exact to the last bit.

Components become whole numbers and vectors are cut into equal parts.  Every part
position has a codebook of short vectors; a code names the nearest entry of each.

Distances need dot products, which BLAS only offers for floating point.  Numbers are
therefore split into limbs so small that each product of limbs, summed over a part,
stays below 2^53 and is exact; the products are put together again as 64-bit integers.
Results thus don't depend on the machine, the partitioning or the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.workers import ship_package

#: A component x becomes floor(SCALE * x).
SCALE = 4096
#: Vectors are assigned in slices of so many rows.
SLICE_ROWS = 4096
#: Squared distances between vectors shorter than this fit a 64-bit integer.
LONGEST = 2.0**30.5


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """``numbers`` as sums of limbs times powers of 2^bits; all but the last are not negative."""
    limbs = []
    while np.abs(numbers).max(initial=0) >= 1 << bits:
        limbs.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*limbs, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with those of ``b``, as 64-bit integers."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry's index (the first of equals) and squared distance for each row of ``part``."""
    distances = (part * part).sum(axis=1)[:, None] - 2 * exact_products(part, book) + (book * book).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, np.take_along_axis(distances, found[:, None], axis=1)[:, 0]


def _whole_numbers(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each slice, and their vectors in whole numbers; vectors are the last column."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            rows = rows.filter(pc.equal(pc.list_value_length(rows.columns[-1]), length))
            values = rows.columns[-1].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = np.floor(values * SCALE)
                fine = np.sqrt((scaled * scaled).sum(axis=1)) < LONGEST
            yield rows.filter(pa.array(fine)), scaled[fine].astype(np.int64)


def _parts(numbers: np.ndarray, parts: int) -> np.ndarray:
    """Axes: part, vector, position within the part.  Zeros fill the last part if the length isn't a multiple."""
    width = -(-numbers.shape[1] // parts)
    filled = np.pad(numbers, ((0, 0), (0, parts * width - numbers.shape[1])))
    return filled.reshape(len(numbers), parts, width).swapaxes(0, 1)


def vector_length(vectors: DataFrame, vector_col: str = "embedding") -> int:
    """The length that most vectors have; 1 if there are none."""
    sizes = vectors.select(F.size(vector_col).alias("n")).where("n > 0").groupBy("n").count()
    most = sizes.orderBy(F.desc("count"), "n").first()
    return most.n if most else 1


def learn_codebooks(
    vectors: DataFrame, length: int, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks by part, entry and position within the part, as whole numbers.

    They start as the parts of the vectors with the smallest ids (null ids last, then by
    components).  Each round assigns all vectors and replaces every used entry by the
    floor of its parts' mean.  Tasks send one sum per entry; only those reach the driver.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, numbers in _whole_numbers(batches, length):
            yield pa.RecordBatch.from_arrays([kept.column(0), pa.array(list(numbers), pa.list_(pa.int64()))], ["id", "v"])

    kind = vectors.schema[id_col].dataType.simpleString()
    first = rows.mapInArrow(convert, f"id {kind}, v array<bigint>").orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()
    books = _parts(np.array([row.v for row in first], np.int64).reshape(-1, length), parts)

    for _ in range(rounds if first else 0):

        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            # The last place of each entry counts its parts.
            sums = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
            for _, numbers in _whole_numbers(batches, length):
                for total, part, book in zip(sums, _parts(numbers, parts), books):
                    np.add.at(total, nearest_entries(part, book)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.int64()))], ["sums"])

        sums = rows.select("v").mapInArrow(add, "sums array<bigint>").select(F.posexplode("sums").alias("place", "n"))
        total = sums.groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).orderBy("place").collect()
        summed = np.array([int(row.n) for row in total], object).reshape(parts, books.shape[1], -1)
        used = summed[:, :, -1:] > 0
        books = np.where(used, summed[:, :, :-1] // np.where(used, summed[:, :, -1:], 1), books).astype(np.int64)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, length: int, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` with ``codes``, a byte per part, and ``error``, the squared distances summed, for the vectors.

    Vectors that are null, hold null or non-finite components, have another length, or
    are so long (some 370,000) that distances leave the range of a long integer have no row.
    Other columns keep their values, whatever they are called.
    """
    ship_package(vectors.sparkSession)
    others = [name for name in vectors.columns if name != vector_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers in _whole_numbers(batches, length):
            found = [nearest_entries(part, book) for part, book in zip(_parts(numbers, len(books)), books)] if len(numbers) else []
            codes = np.array([index for index, _ in found], np.uint8).T
            errors = sum((distance for _, distance in found), np.zeros(len(numbers), np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)], ["others", "codes", "error"]
            )

    rows = vectors.select(F.struct(*others).alias("others"), F.col(vector_col).alias("v"))
    coded = rows.mapInArrow(encode, f"others {rows.schema['others'].dataType.simpleString()}, codes binary, error bigint")
    return coded.select(*(F.col("others")[name].alias(name) for name in others), "codes", "error")


def entry_numbers(books: np.ndarray, length: int) -> Sequence[int]:
    """All components by part, entry and position, without those that only fill the last part."""
    width = books.shape[2]
    return [int(n) for k, book in enumerate(books) for entry in book for n in entry[: max(0, length - k * width)]]
