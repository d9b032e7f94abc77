"""Quality and toxicity of documents, with site priors shrunk by hierarchical empirical Bayes.

1. Evidence.  Half of a bounded, labelled sample tells how much more often each term
   (a word, or the first letters of one) occurs in bad documents.  On the other half a logistic
   regression weighs a document's strongest terms and the shape of its text.
2. Sites.  Every document of the corpus is scored.  The mean score of a host is shrunk
   towards that of the corpus, and the mean of each path on it towards the host's; how
   strongly is estimated from the spread between hosts.  A path with few documents thus keeps
   its host's prior, a large one has its own.
3. Both meet in the document's posterior: its own evidence plus the site's log odds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import materialise
from lapsewatch.llm.workers import ship_package

#: Labelled documents used for fitting, half of them for the terms.
FITTED_ROWS = 12_000
#: A term counts from so many sampled documents on, and is shrunk towards the sample's rate as if by so many more.
TERM_SUPPORT = 3
TERM_PRIOR = 2
PREFIX = 4
TOP_TERMS = 3
#: Words among which repeated ones are counted, so that long texts compare with short ones.
BLOCK = 200
LETTERS = re.compile(r"[^\W\d_]+")
PLAIN_ENDS = ".,;:?)\"'"
ASPECTS = ("junk", "toxic")


def terms(text: str) -> set[str]:
    """Lower-case words of a text, and the beginnings (with a star) of those that are longer."""
    words = set(LETTERS.findall(text.lower()))
    return words | {word[:PREFIX] + "*" for word in words if len(word) > PREFIX}


def shape(text: str) -> list[float]:
    """Shares of shouted, symbol-ended, repeated and letterless words, of repeated lines and of common words (in all blocks and in the worst), and the length."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 22
    # The last block is as long as the others and may overlap the one before.
    starts = [*range(0, n - BLOCK, BLOCK), max(0, n - BLOCK)]
    common = [1 - len(set(words[k : k + BLOCK])) / min(n, BLOCK) for k in starts]
    lines = text.split("\n")
    shares = [
        sum(word.isupper() and len(word) > 1 for word in words) / n,
        sum(not word[-1].isalnum() and word[-1] not in PLAIN_ENDS for word in words) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        sum(not word[0].isalpha() and LETTERS.search(word) is None for word in words) / n,
        sum(common) / len(common),
        max(common),
    ]
    return [*shares, *map(math.sqrt, shares), *(float(s > 0.02) for s in shares), math.log(n) / 10]


def features(text: str, odds: dict[str, tuple[float, float]]) -> list[float]:
    """The shape of a text and, for each aspect, the log odds of its strongest terms."""
    known = [odds[term] for term in terms(text) if term in odds]
    strongest = [(sorted((o[k] for o in known if o[k] > 0), reverse=True) + [0.0] * TOP_TERMS)[:TOP_TERMS] for k in range(len(ASPECTS))]
    return shape(text) + sum(strongest, [])


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, turns: int = 30) -> np.ndarray:
    """Weights, the constant first; zeros where there is nothing to learn from."""
    x = np.c_[np.ones(len(x)), x]
    weights = np.zeros(x.shape[1])
    for _ in range(turns if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * len(x) * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) * np.eye(len(weights)), slope)
    return weights


def term_odds(sample: DataFrame) -> dict[str, tuple[float, float]]:
    """Log odds of each supported term for each aspect; ``sample`` has ``text``, ``junk`` and ``toxic`` and is bounded."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms(text or "")) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), *batch.columns[1:]], ["terms", *ASPECTS])

    counts = (
        sample.select("text", *ASPECTS)
        .mapInArrow(split, "terms array<string>, junk int, toxic int")
        .select(F.explode("terms").alias("term"), *ASPECTS)
        .groupBy("term")
        .agg(F.count("*").alias("n"), *(F.sum(a).alias(a) for a in ASPECTS))
        .where(F.col("n") >= TERM_SUPPORT)
    )
    rates = sample.agg(*(F.coalesce(F.avg(a), F.lit(0.0)).alias(a) for a in ASPECTS)).first()

    def log_odds(bad: int, n: int, rate: float) -> float:
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        own = (bad + TERM_PRIOR * rate) / (n + TERM_PRIOR)
        return math.log(own / (1 - own) * (1 - rate) / rate)

    return {r.term: tuple(log_odds(r[a], r.n, rates[a]) for a in ASPECTS) for r in counts.toLocalIterator()}


def _shrunk(mean: Column, n: Column, prior: Column, strength: float) -> Column:
    return (mean * n + prior * strength) / (n + strength)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def prior_strength(hosts: DataFrame, aspect: str) -> tuple[float, float]:
    """Corpus mean of an aspect and the number of documents that the prior weighs, by the method of moments."""
    totals = hosts.agg(
        F.sum(F.col(aspect) * F.col("n")).alias("sum"),
        F.sum("n").alias("n"),
        F.count("*").alias("hosts"),
        F.var_pop(aspect).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    if not totals.n:
        return 0.0, 1.0
    mean = totals["sum"] / totals.n
    own = totals.spread - mean * (1 - mean) * totals.noise
    return mean, min(1e6, max(1.0, mean * (1 - mean) / own - 1)) if own > 0 else 1e6


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    fitted_rows: int = FITTED_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``text_hash``, ``junk`` and ``toxic``, the posterior probabilities.

    ``labels`` has the id, ``quality`` (0 is junk) and ``toxic`` (1 is toxic); at most
    ``fitted_rows`` of them, chosen by a hash of the id, are used for fitting, everything else covers
    all documents.  Without labels every probability is one half.  Null hosts and paths are sites like any other;
    a null text is an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
        .select(F.col(id_col).alias("label_id"), (F.col("quality") == 0).cast("int").alias("junk"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(fitted_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialise(texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id")), "quality-sample")
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    odds = spark.sparkContext.broadcast(term_odds(sample.where(half == 0)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text or "", odds.value) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), *batch.columns[1:]], ["x", *ASPECTS])

    fitted = sample.where(half == 1).select("text", *ASPECTS).mapInArrow(measured, "x array<double>, junk int, toxic int").collect()
    x = np.array([row.x for row in fitted])
    weights = spark.sparkContext.broadcast([logistic_fit(x, np.array([row[a] for row in fitted])) for a in ASPECTS])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([[1.0, *features(text.as_py() or "", odds.value)] for text in batch.column(0)])
            fits = [x @ w if w.any() else np.zeros(len(x)) for w in (np.resize(w, x.shape[1]) if len(w) > 1 else np.zeros(x.shape[1]) for w in weights.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, fits)], [*batch.schema.names[1:], *ASPECTS])

    rows = docs.select(
        F.col(text_col).alias("text"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(host_col).cast("string").alias("host"),
        F.col(path_col).cast("string").alias("path"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    own = materialise(
        rows.mapInArrow(scored, f"id {kind}, text_hash bigint, host string, path string, junk double, toxic double"), "quality-evidence"
    )
    chance = lambda a: (1 / (1 + F.exp(-F.col(a)))).alias(a)
    paths = own.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.avg(chance(a)).alias(a) for a in ASPECTS))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *((F.sum(F.col(a) * F.col("n")) / F.sum("n")).alias(a) for a in ASPECTS))
    sites = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
    shifts = []
    for a in ASPECTS:
        mean, strength = prior_strength(hosts, a)
        of_host = _shrunk(F.col(f"h.{a}"), F.col("h.n"), F.lit(mean), strength)
        of_path = _shrunk(F.col(f"p.{a}"), F.col("p.n"), of_host, strength)
        shifts.append((_log_odds(of_path) - _log_odds(F.lit(mean))).alias(f"{a}_shift"))
    priors = materialise(sites.select(F.col("p.host").alias("h"), F.col("p.path").alias("p"), *shifts), "quality-sites")
    joined = own.join(priors, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    posterior = lambda a: (1 / (1 + F.exp(-(F.col(a) + F.col(f"{a}_shift"))))).alias(a)
    return joined.select(F.col("id").alias(id_col), "text_hash", *map(posterior, ASPECTS))


def good_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5, id_col: str = "doc_id", text_col: str = "text", **site_cols: str) -> DataFrame:
    """``docs`` without those that are junk or toxic with a probability above ``limit``; all columns are kept."""
    scores = score_documents(docs, labels, id_col=id_col, text_col=text_col, **site_cols)
    bad = scores.where((F.col("junk") > limit) | (F.col("toxic") > limit)).select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash"))
    return docs.join(materialise(bad.distinct(), "rejected"), same, "left_anti")
