"""Mixing corpus sources to target shares by dependent rounding, in DataFrame operations only.

A source that should give 1.3 times its words takes every document once and three
tenths of them twice.  Which ones is decided by pivotal sampling: two documents with
fractional shares meet, and words move at random from one to the other until one of
them is whole (taken or not), while the sum and every expected share stay the same.
Documents of similar length meet in small groups; what a group leaves over meets the rest of
other groups on the next level of a reduction tree, until one is left.  Long documents
are decided first and shorter ones make up for them, so a source of any size is off its
target by no more than half of a short document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import BROADCAST_ROWS, materialise

#: A source gives at most so many copies of its words.
MOST_COPIES = 3
#: Documents that meet in one group of the reduction tree, on average.
GROUP = 256

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def _unit(id_col: str, text_col: str, source_col: str) -> Column:
    """What is decided as one: rows that share id, text and source (null is a source of its own)."""
    return F.xxhash64(id_col, text_col, F.col(source_col).isNull(), source_col)


def source_targets(sources: DataFrame) -> DataFrame:
    """``target`` for each row of ``sources`` (``source``, ``source_size``, ``weight``).

    The targets share out the sum of all sizes by weight.  None exceeds MOST_COPIES
    times its source; what is left over goes to the others by weight.  The table has one
    row per source, so it is ordered as a whole.
    """
    ordered = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A unit of weight is worth `level` words; a source is full from the level `full_at` on.
    cap = MOST_COPIES * F.col("source_size")
    levels = sources.withColumn("full_at", cap / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(everything) - F.sum(cap).over(ordered) + cap) / F.sum("weight").over(rest)
    )
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level)).drop("full_at", "level")


def _meet(a: Column, x: Column) -> Column:
    """Pivotal step between the leftover ``a`` and the document ``x``; one of them joins ``done``."""
    gain = F.least(a["words"] - a["mass"], x["mass"])
    loss = F.least(a["mass"], x["words"] - x["mass"])
    chance = F.pmod(F.xxhash64(a["unit"], x["unit"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    gains = chance * (gain + loss) < loss
    a_whole = F.when(gains, a["words"] - a["mass"] <= x["mass"]).otherwise(a["mass"] <= x["words"] - x["mass"])
    moved = F.when(gains, gain).otherwise(-loss)
    pick = lambda name: F.when(a_whole, x[name]).otherwise(a[name])
    settled = F.struct(
        F.when(a_whole, a["unit"]).otherwise(x["unit"]).alias("unit"), (gains == a_whole).alias("taken")
    )
    return F.struct(
        pick("unit").alias("unit"),
        pick("words").alias("words"),
        F.when(a_whole, x["mass"] - moved).otherwise(a["mass"] + moved).alias("mass"),
        F.concat(a["done"], F.array(settled)).alias("done"),
    )


def _reduce(rows: DataFrame, groups: int) -> tuple[list[DataFrame], DataFrame]:
    """Let the documents of each source meet until one is left: those that became whole, and the leftovers.

    ``rows`` have the number ``n`` of their source's documents; ``groups`` is the largest of them.
    """
    settled = []
    while groups:
        groups = -(-groups // GROUP) if groups > 1 else 0
        rows = rows.withColumn("n", F.ceil(F.col("n") / GROUP).cast("bigint"))
        item = F.struct(F.xxhash64("unit").alias("order"), "unit", "words", "mass")
        met = (
            rows.groupBy("source", "n", F.pmod(F.xxhash64(F.lit(groups), "unit"), F.col("n")).alias("group"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .withColumn("first", F.col("items")[0])
        )
        none = F.expr("cast(array() as array<struct<unit: bigint, taken: boolean>>)")
        start = F.struct(F.col("first.unit"), F.col("first.words"), F.col("first.mass"), none.alias("done"))
        left = F.aggregate(F.expr("slice(items, 2, size(items))"), start, _meet)
        rows = materialise(met.select("source", "n", left.alias("left")).select("source", "n", "left.*"), "mix-level")
        settled.append(rows.select(F.inline("done")))
        rows = rows.drop("done")
        if groups <= 1:
            break
    return settled, rows.drop("n")


def settle(shares: DataFrame) -> DataFrame:
    """``unit`` and ``taken`` for rows of ``source``, ``unit``, ``words`` and ``mass`` (words to take, between 0 and all).

    Documents settle by length, long ones first.  A length's leftover is taken or not,
    whichever is nearer; the words that its source is then over or under change the
    shares of all shorter documents, so a source misses its sum by half a short document, not a long one.
    """
    sized = shares.withColumn("length", F.floor(F.log(2.0, "words") / 2))
    counts = materialise(sized.groupBy(F.col("source").alias("s"), F.col("length").alias("l")).agg(F.count("*").alias("n")), "mix-counts")
    few = F.broadcast if counts.count() <= BROADCAST_ROWS else lambda table: table
    rows = materialise(sized.join(few(counts), F.col("source").eqNullSafe(F.col("s")) & (F.col("length") == F.col("l"))).drop("s", "l"), "mix-shares")
    exact = lambda column: F.sum(column.cast("decimal(30,6)")).cast("double")  # the same in any order
    words, mass = F.col("words"), F.col("mass")
    settled, owed = [], None
    for length, most in counts.groupBy("l").agg(F.max("n")).orderBy(F.desc("l")).collect():
        part = rows.where(F.col("length") == length).drop("length")
        if owed is not None:
            room = part.groupBy(F.col("source").alias("s")).agg(exact(words - mass).alias("above"), exact(mass).alias("below"))
            paid = F.greatest(F.least("owed", "above"), -F.col("below")).alias("paid")
            room = room.join(few(owed), F.col("s").eqNullSafe(F.col("of"))).select("s", "above", "below", paid)
            share = F.when(F.col("paid") > 0, (words - mass) / F.col("above")).when(F.col("paid") < 0, mass / F.col("below"))
            moved = F.coalesce(mass + share * F.col("paid"), mass)
            part = part.join(few(room), F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "unit", "words", F.greatest(F.least(moved, words), F.lit(0.0)).alias("mass"), "n"
            )
        done, left = _reduce(part, most)
        taken = 2 * mass >= words
        settled += [*done, left.select("unit", taken.alias("taken"))]
        rest = left.select(F.col("source").alias("of"), (mass - F.when(taken, words).otherwise(0.0)).alias("owed"))
        if owed is not None:
            rest = rest.union(owed).union(room.select("s", -F.col("paid")))
        owed = materialise(rest.groupBy("of").agg(exact(F.col("owed")).alias("owed")), "mix-owed")
    return reduce(DataFrame.union, settled) if settled else rows.selectExpr("unit", "false as taken")


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``weights`` has a row (``source``, ``weight`` above 0) for each source, null
    included.  Returns the id, ``unit`` (a hash of id, text and source), ``source``, ``size``
    (words), ``source_size``, ``target`` (of the source) and ``copies``.  Rows that
    repeat id, text and source are decided together.  A document without words costs the
    mix nothing and is taken once.  The same table gives the same mix, however it is partitioned.
    """
    sized = materialise(
        docs.select(
            F.col(id_col).alias("id"),
            _unit(id_col, text_col, source_col).alias("unit"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = materialise(source_targets(weighted).withColumnRenamed("source", "s").drop("weight"), "mix-targets")
    rate = F.least(F.lit(float(MOST_COPIES)), F.try_divide(F.col("target"), F.col("source_size")))
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("rate", rate)
    part = F.col("rate") - F.floor("rate")
    shares = (
        rated.where((F.col("size") > 0) & (part > 0))
        .groupBy("source", "unit")
        .agg(F.sum("size").cast("double").alias("words"), F.sum(part * F.col("size")).alias("mass"))
    )
    decided = settle(shares).withColumnRenamed("unit", "u")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor("rate") + F.coalesce(F.col("taken"), F.lit(False)).cast("int"))
    return rated.join(decided, F.col("unit") == F.col("u"), "left").select(
        F.col("id").alias(id_col), "unit", "source", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mixed_documents(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` as mixed: each row as often as ``mix_sources`` takes it."""
    taken = mix_sources(docs, weights, id_col, text_col, source_col).where("copies > 0")
    copies = taken.select(F.col("unit").alias("__unit"), F.col("copies").alias("__copies")).distinct()
    repeated = docs.join(copies, _unit(id_col, text_col, source_col) == F.col("__unit"))
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def repeating_weights(docs: DataFrame, weights: list[int], source_col: str = "source") -> DataFrame:
    """``weights`` dealt in turn to the sources of ``docs``, ordered by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
