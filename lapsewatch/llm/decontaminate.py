"""Benchmark passages in training documents, found through a positional inverted index.

Every benchmark item is cut into windows of consecutive words.  A window can only
occur where its rarest word occurs, so the index keeps the postings of those words
alone: document, position and the words around it.  A posting is then aligned with each
window of its word: first the window's second rarest word must stand at its offset, and then the
whole phrase.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import broadcast_if_small, materialise

#: What separates words: all ASCII characters but letters and digits.
GAP = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrase(words: Column) -> Column:
    """Words joined by spaces, with A-Z in lower case."""
    return F.translate(F.concat_ws(" ", words), UPPER, LOWER)


def windows(items: DataFrame, window: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``words`` (lower case) and ``items``, the ids of those that hold them.

    An item shorter than a window is one window; an item without words has none.
    """
    words = F.filter(F.split(F.translate(text_col, UPPER, LOWER), GAP), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window).alias("words"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def rarest_words(phrases: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``seed`` (a window's rarest word in ``docs``) with ``windows``, all that wait for it.

    Words are looked up in lower case, of all alphabets; the phrase decides exactly.  Each is
    lowered by itself, since some letters depend on what follows them in a text.
    """
    placed = phrases.select("words", "items", F.posexplode("words").alias("offset", "w")).withColumn("w", F.lower("w"))
    terms = broadcast_if_small(materialise(placed.select(F.col("w").alias("term")).distinct(), "benchmark-terms"))
    seen = docs.select(F.explode(F.split(text_col, GAP)).alias("word")).join(terms, F.lower("word") == F.col("term"))
    counts = seen.groupBy("term").agg(F.count("*").alias("n"))
    # A window with a word that no document has cannot occur.
    ranked = (
        placed.join(counts, F.col("w") == F.col("term"), "left")
        .groupBy("words", "items")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "w", "offset"))).alias("by_count"))
        .where("by_count[0].n > 0")
    )
    second = F.coalesce(F.get("by_count", F.lit(1)), F.get("by_count", F.lit(0)))
    entry = F.struct(
        F.col("by_count")[0]["offset"].alias("offset"),
        F.size("words").alias("n"),
        (second["offset"] - F.col("by_count")[0]["offset"]).alias("second_at"),
        second["w"].alias("second"),
        F.concat_ws(" ", "words").alias("phrase"),
        "items",
    )
    return ranked.groupBy(F.col("by_count")[0]["w"].alias("seed")).agg(F.collect_list(entry).alias("windows"))


def postings(docs: DataFrame, seeds: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: each place of a seed word, with up to ``window`` - 1 words on either side."""
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.split(text_col, GAP).alias("all_words"))
    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    return (
        words.select("id", "text_hash", "all_words", F.posexplode("all_words").alias("at", "word"))
        .join(broadcast_if_small(seeds.select("seed")), F.lower("word") == F.col("seed"))
        .select("id", "text_hash", "seed", "at", first.alias("first"), F.slice("all_words", first + 1, F.lit(2 * window - 1)).alias("around"))
    )


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slack: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold benchmark windows: id, ``text_hash``, ``spans`` and ``near_spans``.

    A span has ``start`` and ``end`` (word positions, end exclusive) and the ``items``
    with that window.  ``near_spans`` lists proximity matches: the two rarest words of
    a window stand within ``slack`` words of their distance there, but the phrase differs; with
    0 there are none.  Documents without either are left out.  Rows that repeat id and
    text share one result row; null texts and items have no words.
    """
    seeds = materialise(rarest_words(windows(items, window, item_col, item_text_col), docs, text_col), "benchmark-seeds")
    index = materialise(postings(docs, seeds, window, id_col, text_col), "benchmark-postings")
    here = F.col("at") - F.col("first")  # the seed's place among the words around it
    aligned = lambda w: F.slice("around", here - w["offset"] + 1, w["n"])
    fits = lambda w: w["offset"] <= here
    beside = lambda w, by: F.lower(F.get("around", here + w["second_at"] + by)) == w["second"]
    exact = lambda w: fits(w) & beside(w, 0) & (_phrase(aligned(w)) == w["phrase"])
    near = lambda w: (
        F.exists(F.sequence(F.lit(-slack), F.lit(slack)), lambda by: (here + w["second_at"] + by >= 0) & beside(w, by)) & ~exact(w)
    )
    span = lambda w: F.struct(
        (F.col("at") - w["offset"]).alias("start"), (F.col("at") - w["offset"] + w["n"]).alias("end"), w["items"].alias("items")
    )
    found = index.join(broadcast_if_small(seeds), "seed").select(
        "id",
        "text_hash",
        F.transform(F.filter("windows", exact), span).alias("spans"),
        (F.transform(F.filter("windows", near), span) if slack else F.expr("slice(transform(windows, w -> struct(0 as start, 0 as end, w.items as items)), 1, 0)")).alias("near_spans"),
    )
    return (
        found.where((F.size("spans") > 0) | (F.size("near_spans") > 0))
        .groupBy("id", "text_hash")
        .agg(*(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "near_spans")))
        .withColumnRenamed("id", id_col)
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    grown = lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(a["reach"], s["start"]), F.lit(0))).cast("bigint").alias("n"),
        F.greatest(a["reach"], s["end"]).alias("reach"),
    )
    return F.aggregate(spans, start, grown, lambda a: a["n"])


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items`` found there."""
    found = materialise(benchmark_matches(docs, items, window, id_col=id_col, text_col=text_col), "benchmark-matches").select(
        F.col(id_col).alias("found_id"),
        F.col("text_hash").alias("found_hash"),
        covered_words(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("spans.items"))).alias("items"),
    )
    # Between gaps stand words; a gap at either end of the text has no word beyond it.
    pieces = F.split(text_col, GAP)
    n_words = F.size(pieces) - (F.get(pieces, F.lit(0)) == "").cast("int") - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")
    counted = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), F.coalesce(n_words, F.lit(0)).cast("bigint").alias("n_words"))
    same = F.col(id_col).eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(found, same, "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def clean_documents(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    found = materialise(benchmark_matches(docs, items, window, id_col=id_col, text_col=text_col).select(F.col("text_hash").alias("__found")).distinct(), "contaminated")
    return docs.join(found, F.xxhash64(text_col) == F.col("__found"), "left_anti")
