"""Token ids of a corpus in entropy-coded files that can be decoded in parallel.

The format is a Parquet table, so that any store Spark reaches can hold it and lost
tasks are written again.  A file holds documents in ascending id order; a row of it is
a segment of whole documents:

* ``counts``: the segment's frequency table (zlib, one unsigned 32-bit number per id),
  scaled to 2**20 in all and shared by all of its blocks;
* ``blocks``: independent blocks of up to 2**18 ids.  Each is coded by a range
  asymmetric numeral system with up to 1024 interleaved 64-bit states, and its entry is a checkpoint:
  number of ids, final states, coded words and the CRC-32 of the ids;
* ``doc_ids`` and ``lengths``: the segment's documents;
* ``file_no`` and ``first_token``: where the segment begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.tokenizing import default_tokenizer, read_tokenizer, text_coder
from lapsewatch.llm.workers import ship_package

TABLE_BITS = 20
TABLE_SIZE = 1 << TABLE_BITS
LOW = np.uint64(1 << 31)
#: A state at or above (frequency << CARRY_BITS) gives up 32 bits before it takes an id.
CARRY_BITS = np.uint64(31 - TABLE_BITS + 32)
WORD = np.uint64(32)
BLOCK_TOKENS = 1 << 18
SEGMENT_TOKENS = 1 << 21
LANES = 1024

BLOCK = pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])


def scaled_counts(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to TABLE_SIZE in all, with at least 1 for each id that occurs."""
    total = int(counts.sum())
    scaled = np.where(counts > 0, np.maximum(1, counts * TABLE_SIZE // total), 0)
    rest = TABLE_SIZE - int(scaled.sum())
    if rest > 0:
        scaled[np.argmax(scaled)] += rest
    while rest < 0:  # rare ids were rounded up; frequent ones pay for it
        top = np.argsort(scaled)[-1024:]
        paid = np.minimum(scaled[top] // 8, -rest)
        spent = np.minimum(np.cumsum(paid), -rest)
        scaled[top] -= np.diff(spent, prepend=0)
        rest += int(spent[-1])
    return scaled.astype(np.uint64)


class IdCodec:
    """Codes ids with one frequency table."""

    def __init__(self, scaled: np.ndarray):
        self.frequency = scaled
        self.start = np.cumsum(scaled, dtype=np.uint64) - scaled
        self.slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Final states and coded words of ``ids`` (not empty)."""
        lanes = min(LANES, max(1, len(ids) // 64))
        steps = -(-len(ids) // lanes)
        padded = np.full(steps * lanes, int(np.argmax(self.frequency)), ids.dtype)
        padded[: len(ids)] = ids
        frequency = self.frequency[padded].reshape(steps, lanes)
        start = self.start[padded].reshape(steps, lanes)
        states, words = np.full(lanes, LOW), []
        for f, s in zip(frequency[::-1], start[::-1]):
            full = states >= (f << CARRY_BITS)
            words.append(states[full].astype("<u4"))
            states = np.where(full, states >> WORD, states)
            whole = states // f
            states = (whole << np.uint64(TABLE_BITS)) + (states - whole * f) + s
        return states.astype("<u8").tobytes(), np.concatenate(words[::-1]).tobytes()

    def decode(self, n: int, states: bytes, words: bytes) -> np.ndarray:
        """The ``n`` ids of a block; ValueError if the states do not end where coding began."""
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        x, stream, at = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4").astype(np.uint64), 0
        ids = np.empty((-(-n // len(x)), len(x)), np.uint32)
        for row in ids:
            slot = x & np.uint64(TABLE_SIZE - 1)
            row[:] = self.slots[slot]
            x = self.frequency[row] * (x >> np.uint64(TABLE_BITS)) + slot - self.start[row]
            empty = np.flatnonzero(x < LOW)
            x[empty] = (x[empty] << WORD) | stream[at : at + len(empty)]
            at += len(empty)
        if at != len(stream) or (x != LOW).any():
            raise ValueError("a block of token ids is damaged")
        return ids.reshape(-1)[:n]


def _segment(doc_ids: list, texts: list[bytes], first_token: int, id_type: pa.DataType) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    counts = np.bincount(ids)
    scaled = scaled_counts(counts)
    codec, blocks = IdCodec(scaled), []
    for k in range(0, len(ids), BLOCK_TOKENS):
        part = ids[k : k + BLOCK_TOKENS]
        states, words = codec.encode(part)
        blocks.append({"n": len(part), "states": states, "words": words, "crc32": zlib.crc32(part)})
    return pa.RecordBatch.from_pydict(
        {
            "file_no": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "first_token": pa.array([first_token], pa.int64()),
            "n_tokens": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(id_type)),
            "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
            "counts": pa.array([zlib.compress(scaled.astype("<u4").tobytes(), 1)], pa.binary()),
            "blocks": pa.array([blocks], pa.list_(BLOCK)),
        }
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    files: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` to each document and write the files to ``path``.

    Documents are in ascending id order, null ids first; repeated ids stand together in
    any order.  A null or empty text is its end id alone.  ``files`` defaults to the
    session's number of shuffle partitions.  No files are written for an empty table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file or default_tokenizer()))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_coder(spec.value)
        doc_ids, texts, size, first_token = [], [], 0, 0
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(coder.encode(text.as_py() or b"") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield _segment(doc_ids, texts, first_token, id_type)
                    first_token += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield _segment(doc_ids, texts, first_token, id_type)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange(files or int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    ordered.sortWithinPartitions("id").mapInArrow(
        encode,
        f"file_no int, first_token bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<bigint>, counts binary,"
        " blocks array<struct<n: int, states: binary, words: binary, crc32: bigint>>",
    ).write.option("compression", "none").parquet(path)


def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each segment of the batches: its batch, its row there and all of its ids."""
    for batch in batches:
        for k in range(batch.num_rows):
            codec = IdCodec(np.frombuffer(zlib.decompress(batch["counts"][k].as_py()), "<u4").astype(np.uint64))
            parts = []
            for block in batch["blocks"][k]:
                block = block.as_py()
                parts.append(codec.decode(block["n"], block["states"], block["words"]))
                if zlib.crc32(parts[-1]) != block["crc32"]:
                    raise ValueError("a block of token ids does not match its checksum")
            yield batch, k, np.concatenate(parts)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, k, ids in decode_segments(batches):
        lengths = np.array(batch["lengths"][k].as_py())
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(ids[e - n : e]) for n, e in zip(lengths.tolist(), ends.tolist())]
        starts = batch["first_token"][k].as_py() + ends - lengths
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_ids"][k].values,
                pa.array(np.full(len(ends), batch["file_no"][k].as_py(), np.int32)),
                pa.array(starts),
                pa.array(lengths),
                pa.array(sums, pa.int64()),
            ],
            ["doc_id", "file_no", "start", "n_tokens", "ids_crc32"],
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all files; one row per document: its id, ``start`` (ids before it in the
    whole corpus), ``n_tokens`` with the end id, and ``ids_crc32`` over its ids as
    little-endian unsigned 32-bit integers.  Damaged blocks raise an error."""
    ship_package(spark)
    table = spark.read.parquet(path)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()
    found = table.mapInArrow(_digests, f"doc_id {kind}, file_no int, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per file, whatever the number of documents.
    files = table.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("before"))
    return found.join(F.broadcast(before), "file_no").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
