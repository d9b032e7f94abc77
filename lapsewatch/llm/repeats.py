"""Long passages that occur earlier in the corpus, found exactly and removed.

A window is a passage of WINDOW bytes; it is repeated if it also starts at an earlier
place (smaller id, or earlier in the same text).  Windows are too many to shuffle, so they
travel in ranges:

1. Every window has an anchor, the one of its pieces of ANCHOR bytes that hashes lowest.
   Neighbouring windows share their anchor; equal windows have equal ones.  A range of windows with
   one anchor is a single row with a hash of the anchor and a hash of all its bytes.
2. Ranges that are equal as a whole repeat the first of them.  If an anchor has
   only one kind of range, nothing is left to compare.
3. Else the first range of each kind is read again, and its windows are compared one by
   one with those of the anchor's other ranges.  These are the ends of common passages, a small part of the corpus.

Tasks settle repeats among their own rows before the shuffle, so a passage that a
third of all documents share arrives once from each batch and not once from each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import broadcast_if_small, materialise
from lapsewatch.llm.workers import ship_package

WINDOW, ANCHOR = 100, 32
#: Bytes hashed at a time, also of a longer text.
PIECE = 1 << 21
#: Ranges of one anchor that are compared in one task; those of more frequent anchors are dealt out by window.
COMPARED_TOGETHER = 1000

SPANS = "array<struct<start: bigint, end: bigint>>"

ODD = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64((1 << 22) - 1)


def _inverse(a: np.uint64) -> np.uint64:
    """``x`` with a * x = 1 modulo 2**64; each step doubles the right bits."""
    x = a
    with np.errstate(over="ignore"):
        for _ in range(6):
            x = x * (np.uint64(2) - a * x)
    return x


POWERS = np.cumprod(np.full(PIECE + WINDOW, ODD, np.uint64))
INVERSES = np.cumprod(np.full(PIECE + WINDOW, _inverse(ODD), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashed:
    """Hashes of any passage of some bytes, from sums of their weighted values."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * INVERSES[start])


def window_ranges(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of windows with one anchor: hashes of anchor and range, first window and number of windows."""
    width = WINDOW - ANCHOR + 1
    for at in range(0, max(0, len(text) - WINDOW + 1), PIECE):
        data = np.frombuffer(text, np.uint8, min(len(text) - at, PIECE + WINDOW - 1), at)
        hashed, places = Hashed(data), np.arange(len(data) - ANCHOR + 1)
        anchors = hashed.of(places, places + ANCHOR)
        # The lowest hash, and its first place, among the anchors of each window.
        low, reach = (anchors & ~PLACE_BITS) | places.astype(np.uint64), 1
        while 2 * reach <= width:
            low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
        place = (low & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        yield anchors[place[first]].view(np.int64), hashed.of(first, last + WINDOW).view(np.int64), first + at, last - first + 1


def settled(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which rows repeat an earlier one (by ``order``) with the same hashes (columns)."""
    by = np.lexsort((order, *hashes.T))
    same = (hashes[by][1:] == hashes[by][:-1]).all(axis=1)
    repeated = np.zeros(len(order), bool)
    repeated[by[1:]] = same
    return repeated


ROW = ["hash", "kind", "doc", "text_hash", "start", "n", "repeated"]


def _rows(ids: pa.Array, texts: pa.Array, doc: np.ndarray, hashes: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of one batch.  Ranges that it settles itself are joined where they touch, and get hashes of their own to spread them."""
    rank = np.asarray(pc.rank(ids, null_placement="at_start", tiebreaker="dense")).astype(np.int64)
    repeated = settled(hashes, (rank[doc] << 40) + start)
    touches = repeated[1:] & repeated[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1])
    first = np.flatnonzero(np.r_[True, ~touches])
    n = np.add.reduceat(n, first)
    doc, hashes, start, repeated = doc[first], hashes[first], start[first], repeated[first]
    hashes = np.where(repeated[:, None], _mixed((start + doc * PIECE).astype(np.uint64)).view(np.int64)[:, None], hashes)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), ids.take(pa.array(doc)), texts.take(pa.array(doc)), pa.array(start), pa.array(n.astype(np.int32)), pa.array(repeated)],
        ROW,
    )


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(k, *part) for k, text in enumerate(batch.column(2)) for part in window_ranges(text.as_py() or b"")]
        if found:  # in the order of the texts and of the windows in them
            doc = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
            anchor, kind, start, n = (np.concatenate(part) for part in list(zip(*found))[1:])
            yield _rows(batch.column(0), batch.column(1), doc, np.c_[anchor, kind], start, n)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the ranges that are listed for each text."""
    for batch in batches:
        for k, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
            text, rows = text.as_py(), wanted.values
            start, n = rows.field("start").to_numpy(), rows.field("n").to_numpy()
            data = [text[a : a + b + WINDOW - 1] for a, b in zip(start.tolist(), n.tolist())]
            take = pa.array(np.full(len(rows), k))
            yield pa.RecordBatch.from_arrays(
                [rows.field("hash"), rows.field("ranges"), batch.column(0).take(take), batch.column(1).take(take), rows.field("start"), rows.field("n"), pa.array(data, pa.binary())],
                ["hash", "ranges", "doc", "text_hash", "start", "n", "data"],
            )


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start in the text and hash of every window in the ranges of ``table``."""
    parts = []
    for at in range(0, table.num_rows, 8192):  # at most 168 bytes each
        part = table.slice(at, 8192)
        n, data = np.asarray(part["n"]).astype(np.int64), part["data"].to_pylist()
        offset = np.r_[0, np.cumsum([len(d) for d in data])][:-1]
        row = np.repeat(np.arange(len(n)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = offset[row] + inner
        hashes = Hashed(np.frombuffer(b"".join(data), np.uint8)).of(place, place + WINDOW).view(np.int64)
        parts.append((row + at, np.asarray(part["start"])[row] + inner, hashes))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of ranges that arrive by anchor, and for each anchor from first to last."""
    waiting: pa.Table | None = None

    def repeats(table: pa.Table) -> pa.RecordBatch:
        row, start, hashes = _windows(table)
        anchor = np.asarray(table["hash"])[row]
        at = np.flatnonzero(settled(np.c_[anchor, hashes], row.astype(np.int64) * 128 + start - np.asarray(table["start"])[row]))
        first = np.flatnonzero(np.r_[True, (np.diff(row[at]) != 0) | (np.diff(start[at]) != 1)]) if len(at) else at
        n = np.diff(np.r_[first, len(at)])
        take = pa.array(row[at[first]])
        columns = [table[c].combine_chunks().take(take) for c in ("doc", "text_hash")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start[at[first]]), pa.array(n.astype(np.int32))], ["doc", "text_hash", "start", "n"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]).combine_chunks() if waiting is not None else table
        hashes = np.asarray(table["hash"])
        whole = int(np.flatnonzero(hashes == hashes[-1])[0]) if len(hashes) else 0  # the last anchor may go on
        if whole:
            yield repeats(table.slice(0, whole))
        waiting = table.slice(whole)
    if waiting is not None and waiting.num_rows:
        yield repeats(waiting)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, start, hashes = _windows(batch)
            yield _rows(batch["doc"], batch["text_hash"], row, np.c_[hashes, np.asarray(batch["hash"])[row]], start, np.ones(len(row), np.int32))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that the sorted ``ranges`` of each document cover together."""
    for batch in batches:
        joined = []
        for ranges in batch.column(2):
            spans: list[dict] = []
            for row in ranges.as_py():
                start, end = row["start"], row["start"] + row["n"] + WINDOW - 1
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            joined.append(spans)
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(joined, span_type)], ["d", "h", "spans"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of repeated windows (``doc``, ``text_hash``, ``start``, ``n``) of ``docs`` (``doc``, ``text_hash``, ``data``)."""
    kind = docs.schema["doc"].dataType.simpleString()
    place = f"doc {kind}, text_hash bigint, start bigint, n int"
    row = f"hash bigint, kind bigint, {place}, repeated boolean"
    columns = ["doc", "text_hash", "start", "n"]
    of_kind = Window.partitionBy("hash", "kind").orderBy("doc", "text_hash", "start")
    of_anchor = Window.partitionBy("hash")
    ranges = (
        docs.mapInArrow(_ranges, row)
        .withColumn("repeated", F.col("repeated") | (F.row_number().over(of_kind) > 1))
        .withColumns({"ranges": F.count("*").over(of_anchor), "several": F.min("kind").over(of_anchor) < F.max("kind").over(of_anchor)})
    )
    marked = materialise(ranges.where("repeated or several").drop("kind", "several"), "repeated-ranges")
    open_ranges = (
        marked.where("not repeated")
        .groupBy(F.col("doc").alias("d"), F.col("text_hash").alias("h"))
        .agg(F.collect_list(F.struct("hash", "ranges", "start", "n")).alias("wanted"))
    )
    same = F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    texts = docs.join(materialise(open_ranges, "open-ranges"), same).drop("d", "h")
    contexts = materialise(texts.mapInArrow(_contexts, f"hash bigint, ranges bigint, {place}, data binary"), "range-bytes")
    few, many = contexts.where(F.col("ranges") <= COMPARED_TOGETHER), contexts.where(F.col("ranges") > COMPARED_TOGETHER)
    compared = few.repartition("hash").sortWithinPartitions("hash", "doc", "text_hash", "start").mapInArrow(_compare, place)
    dealt = many.mapInArrow(_single_windows, row).withColumn("repeated", F.col("repeated") | (F.row_number().over(of_kind) > 1))
    return marked.where("repeated").select(*columns).union(compared).union(dealt.where("repeated").select(*columns))


def one_of_each(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each ``doc`` and ``text_hash``.  Only texts that are given more than once are shuffled."""
    keys = rows.groupBy(F.col("doc").alias("d"), F.col("text_hash").alias("h")).agg(F.count("*").alias("n")).where("n > 1").select("d", "h")
    repeated = materialise(keys, "repeated-rows")
    if repeated.isEmpty():
        return rows
    repeated, same = broadcast_if_small(repeated), F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    firsts = rows.join(repeated, same, "left_semi").dropDuplicates(["doc", "text_hash"])
    return rows.join(repeated, same, "left_anti").union(materialise(firsts, "repeated-texts"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes``, ``spans`` (removed, as byte offsets ``start``, ``end``) and ``kept``, the other bytes.

    A byte goes if a repeated window covers it; windows are judged in the texts as
    given and never cross documents.  Null ids come first in the order.  Rows that repeat both id and
    text are one document and get the same result.  A null text is empty.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("data"))
    ranges = materialise(repeated_ranges(one_of_each(rows)), "repeats")
    found = ranges.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("ranges"))
    spans = materialise(found.mapInArrow(_joined, f"d {kind}, h bigint, spans {SPANS}"), "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, spans = text.as_py() or b"", spans.as_py()
                ends = [0, *(s["end"] for s in spans)]
                starts = [*(s["start"] for s in spans), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "spans", "kept"])

    same = F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    joined = rows.join(spans, same, "left")
    joined = joined.select("doc", "data", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"))
    cleaned = joined.mapInArrow(cut, f"id {kind}, n_bytes bigint, spans {SPANS}, kept binary")
    return cleaned.withColumnRenamed("id", id_col)
