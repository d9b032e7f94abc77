"""SimHash near-duplicates: fingerprints of word shingles, linked by a hierarchical index in Gray order.

The index answers "which fingerprints differ in at most two bits" without comparing
pairs.  A 64-bit fingerprint has four quarters, and two fingerprints within two bits
agree on at least two of them.  So the index keeps the fingerprints in six orders,
each with another two quarters in front, and ranks them in Gray order, where codes
that share their leading bits stand together:

* upper nodes are the shared leading halves of the Gray ranks.  A node whose members
  are fewer than two cannot hold a link and is pruned as a whole;
* in the other nodes every member descends to the leaves at most one bit away from
  it in its other half.  Two members meet in a leaf exactly when their differences
  add up to two or less.  All members of a leaf are linked to its smallest one.

Every step emits a fixed number of rows for each fingerprint, so a group of a million
near copies costs as much as a million unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.store import materialise
from lapsewatch.llm.workers import ship_package

SEED = 42
#: Shingles hashed at a time; bounds the memory for very long texts.
HASHED_AT_ONCE = 1 << 16
#: The two quarters (0 is the lowest) that each order of the index puts in front.
LEADING_QUARTERS = [(3, 2), (3, 1), (3, 0), (2, 1), (2, 0), (1, 0)]
MAX_BITS = 2


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words."""
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    reach = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - reach + 1], ends[reach - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), HASHED_AT_ONCE):
        spans = zip(starts[k : k + HASHED_AT_ONCE].tolist(), ends[k : k + HASHED_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``fingerprint`` (bigint) of each row of ``docs``."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _reordered(code: Column, leading: tuple[int, int]) -> Column:
    """``code`` with the two leading quarters in front and the others behind."""
    order = [*leading, *(q for q in (3, 2, 1, 0) if q not in leading)]
    parts = [F.shiftleft(F.shiftrightunsigned(code, 16 * q).bitwiseAND(F.lit(0xFFFF)), 16 * (3 - k)) for k, q in enumerate(order)]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray order; equal leading bits give equal leading bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def near_links(codes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within two bits of each other."""
    orders = F.array(
        *(
            F.struct(F.lit(k).alias("ordering"), _reordered(F.col("fingerprint"), quarters).alias("code"))
            for k, quarters in enumerate(LEADING_QUARTERS)
        )
    )
    members = codes.select("fingerprint", F.inline(orders)).select(
        "fingerprint",
        "ordering",
        F.shiftrightunsigned(gray_rank(F.col("code")), 32).alias("node"),
        F.col("code").bitwiseAND(F.lit(0xFFFFFFFF)).alias("rest"),
    )
    shared = members.groupBy("ordering", "node").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << k).cast("bigint") for k in range(32)))
    visits = (
        members.join(shared, ["ordering", "node"])
        .select("fingerprint", "ordering", "node", "rest", F.explode(flips).alias("flip"))
        .select("fingerprint", "ordering", "node", F.col("rest").bitwiseXOR(F.col("flip")).alias("leaf"))
    )
    leaf = ["ordering", "node", "leaf"]
    smallest = visits.groupBy(*leaf).agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a < z")
    return (
        visits.join(smallest.drop("z"), leaf)
        .where("a < fingerprint")
        .select("a", F.col("fingerprint").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    A text is lower-cased (A-Z), split at ASCII white space and hashed in shingles of
    ``shingle_words`` words; a shorter text is one shingle.  Documents whose
    fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest id that links lead to.  Texts that are null, empty or blank share the
    fingerprint zero and are linked like any other.  A repeated id gives a row for each of its
    rows; a null id takes part but names a component only if it has no other id.
    """
    printed = materialise(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = materialise(printed.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-codes")
    groups = connected_components(near_links(codes.select("fingerprint")))
    labelled = codes.join(groups, codes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_code = labelled.join(named, "component").select(F.col("fingerprint").alias("code"), "component_id")
    return printed.join(by_code, F.col("fingerprint") == F.col("code")).select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    All columns are kept.  Null ids come first and equal ids are told apart by their
    texts, so a group without ids keeps one row, too; of rows that repeat both, one stays.
    """
    keyed = docs.withColumn("__key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicates(keyed, shingle_words, "__key", text_col)
    kept = groups.select(F.col("component_id").alias("__kept")).distinct()
    repeats = Window.partitionBy("__key").orderBy("__key")
    return (
        keyed.join(kept, F.col("__key") == F.col("__kept"), "left_semi")
        .withColumn("__repeat", F.row_number().over(repeats))
        .where("__repeat = 1")
        .select(*docs.columns)
    )
