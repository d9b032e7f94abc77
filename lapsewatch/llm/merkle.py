"""Hash tree over a table: one root vouches for every row, and a short proof for each of them.

Rows are leaves, ordered within their group; runs of 16 neighbours become a parent until
one node, the group's root, is left.  The groups' roots grow into the table's root alike.

To fold a leaf is to compute the root anew with its digest as received.  A parent keeps a
copy of its hash state before each child, so folding resumes there and reads only
the replacement and the siblings to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import broadcast_if_small, materialise
from lapsewatch.llm.workers import ship_package

FANOUT = 16
#: Characters of a digest.
DIGEST = 64
#: Parents whose hash states a worker keeps (some 6 KB for each).
KEPT_PARENTS = 2_000

#: Column names of documents that make up a leaf.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEPS = "array<struct<slot:int,children:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` within their ``tree`` in the given order, and the tree's ``size``.

    Rows are sorted across all tasks; only the number of rows by task and tree is summed
    up afterwards, so a tree may be of any size.
    """
    keys = ["tree", *order]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id())
    lines = materialise(spread, "leaves").withColumn("task", F.shiftright("line", 33))
    counts = lines.groupBy("tree", "task").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    starts = counts.select(
        "tree",
        "task",
        (F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    placed = lines.join(broadcast_if_small(materialise(starts, "leaf-counts")), ["tree", "task"])
    return placed.withColumn("at", F.col("line") + F.col("shift")).drop("line", "task", "shift")


def _parents(nodes: DataFrame, purpose: str, *carried: str) -> DataFrame:
    """One row per run of nodes: ``tree``, ``size`` (of the level below), ``at``, ``children`` (digests in a row) and ``digest``.

    A node that is alone in its tree stays what it is.
    """
    runs = nodes.groupBy("tree", "size", F.expr(f"at div {FANOUT}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", *carried))).alias("members")
    )
    runs = runs.withColumn("children", F.array_join("members.digest", ""))
    runs = runs.withColumn("digest", F.when(F.col("size") == 1, F.col("children")).otherwise(F.sha2("children", 256)))
    return materialise(runs if carried else runs.drop("members"), purpose)


def _levels(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """Parents of ``nodes``, their parents and so on, up to the root of the largest tree."""
    levels = [_parents(nodes, "tree-level", *carried)]
    while not (rest := levels[-1].where(F.col("size") > FANOUT)).isEmpty():
        size = F.ceil(F.col("size") / FANOUT).alias("size")
        levels.append(_parents(rest.select("tree", size, "at", "digest"), "tree-level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [level.where(F.col("size") <= FANOUT).select("tree", "digest") for level in levels]
    return materialise(_union(roots), "tree-roots")


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def _with_steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with ``steps``: its ancestors' children and the slot among them, nearest first.

    ``above`` has the steps over each tree's root.  Every join meets a parent with its 16
    children at most, however large the tree.
    """
    upper = None
    for level in reversed(levels):
        steps = level.where(F.col("size") <= FANOUT).join(above, "tree")
        if upper is not None:
            rest = level.where(F.col("size") > FANOUT).withColumn("up", F.expr(f"at div {FANOUT}"))
            step = F.struct((F.col("at") % FANOUT).cast("int").alias("slot"), F.col("siblings").alias("children"))
            rest = rest.join(upper, ["tree", "up"]).withColumn("steps", F.concat(F.array(step), "over"))
            steps = steps.unionByName(rest.drop("up", "siblings", "over"))
        upper = steps.select("tree", F.col("at").alias("up"), F.col("children").alias("siblings"), F.col("steps").alias("over"), "root")
    return steps


@lru_cache(maxsize=KEPT_PARENTS)
def hash_states(children: str) -> list[Any]:
    """A parent's hash state before each of its children."""
    state, kept = hashlib.sha256(), []
    for at in range(0, len(children), DIGEST):
        kept.append(state.copy())
        state.update(children[at : at + DIGEST].encode())
    return kept


def fold(digest: str, steps: list[tuple[str, int]]) -> str:
    """The root that ``digest`` leads to; ``steps`` are the ancestors' children and the slot to replace."""
    for children, slot in steps:
        state = hash_states(children)[slot].copy()
        state.update((digest + children[(slot + 1) * DIGEST :]).encode())
        digest = state.hexdigest()
    return digest


def siblings(children: str, slot: int) -> str:
    """Digests of a parent's other children, in their order."""
    return children[: slot * DIGEST] + children[(slot + 1) * DIGEST :]


def _fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for members, size, children, steps, root in zip(*(column.to_pylist() for column in batch.columns)):
            above = [(step["children"], step["slot"]) for step in steps]
            beside = "".join(siblings(*step) for step in above)
            for slot, member in enumerate(members):
                own = [(children, slot)] if size > 1 else []  # a lone leaf is its tree's root
                proof = hashlib.sha256((siblings(children, slot) + beside).encode()).hexdigest()
                rows.append((member["id"], member["digest"], root, proof, fold(member["received"], own + above)))
        names = ["id", "leaf", "subroot", "proof_sha256", "folded_root"]
        columns = list(zip(*rows)) or [[]] * len(names)
        kinds = [batch.schema.field("members").type.value_type.field("id").type, *[pa.string()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def verify_documents(
    docs: DataFrame, received: Mapping[str, Column] | None = None, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source"
) -> DataFrame:
    """Each document's place in the hash tree of ``docs``, and whether what was received still leads to its root.

    ``received`` has, by column, the values to check against those that the tree was
    built from; other columns count as received unchanged.  Groups are the values of
    ``group_col``, null first; documents ascend by id within them, null first, and those
    with the same id by their digest.

    Returns the id, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (digest of
    all siblings on the way to the root), ``folded_root`` and ``verified``.
    """
    ship_package(docs.sparkSession)
    changed = received or {}
    kind = docs.schema[id_col].dataType.simpleString()
    group = F.col(group_col).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest(*map(F.col, fields)).alias("digest"),
        leaf_digest(*(changed.get(name, F.col(name)) for name in fields)).alias("received"),
    )
    levels = _levels(_numbered(leaves, "id", "digest", "received"), "id", "received")
    groups = _roots(levels)
    # The groups' roots are the leaves of one more tree; their names go along as ids.
    top = _levels(_numbered(groups.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), "id"), "id")
    root = _roots(top).first()
    nothing = groups.sparkSession.createDataFrame([("", "", [])], f"tree string, root string, steps {STEPS}")
    runs = _with_steps(top, nothing).select(F.explode("members").alias("m"), "size", "children", "steps")
    step = F.struct((F.col("m.at") % FANOUT).cast("int").alias("slot"), "children")
    over = F.when(F.col("size") > 1, F.concat(F.array(step), "steps")).otherwise(F.col("steps"))
    above = runs.select(F.col("m.id").alias("tree"), F.col("m.digest").alias("root"), over.alias("steps"))
    folded = _with_steps(levels, above).select("members", "size", "children", "steps", "root").mapInArrow(
        _fold_runs, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    whole = F.lit(root.digest if root else None).cast("string")
    found = folded.select("id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
    return found.withColumnRenamed("id", id_col)
