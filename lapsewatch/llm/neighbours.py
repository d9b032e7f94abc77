"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest
first.  Near vectors see them in a similar order.  The index is a table of blocks; each
holds some thousand vectors and an inverted file that posts, for every pivot, the
vectors that have it among their nearest ones and at which place.

A query walks the posting lists of its own nearest pivots and adds up the differences
of places (footrule distance).  The closest part of each block is then ranked by the true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import materialise
from lapsewatch.llm.workers import ship_package

PIVOTS = 256
#: Pivots that a vector is posted under.
POSTED = 128
BLOCK_ROWS = 4096
#: Share of a block that is ranked by true distance, and the least number of rows.
RERANKED_SHARE, LEAST_RERANKED = 0.08, 200

#: Nearest pivots that tell different vectors from copies with small changes.
LEADING = 3

BLOCK = "n int, ids binary, vectors binary, places binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that can be compared.

    Null or zero vectors, those with null or non-finite components and those of
    another length than most are left out, as are null ids.
    """
    v = F.col("v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & fine)
    length = rows.groupBy(F.size("v").alias("k")).count().orderBy(F.desc("count"), "k").first()
    return rows.where(F.size("v") == (length.k if length else 0))


def choose_pivots(rows: DataFrame, pivots: int) -> np.ndarray:
    """Up to ``pivots`` vectors that lie apart from each other.

    Four times as many candidates are chosen by a hash of their components.  Those that
    are closer to an earlier one than half the usual distance come last: pivots in the
    same place would all be seen at once and say nothing new.
    """
    chosen = rows.select(F.xxhash64("v").alias("h")).distinct().orderBy("h").limit(4 * pivots)
    found = rows.join(F.broadcast(chosen), F.xxhash64("v") == F.col("h")).groupBy("h").agg(F.first("v").alias("v"))
    candidates = np.array([row.v for row in found.orderBy("h").collect()])
    if len(candidates) <= pivots:
        return candidates
    squares = (candidates**2).sum(axis=1)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * candidates @ candidates.T, 0))
    least = np.median(distances) / 2
    apart, close = [], []
    for k in range(len(candidates)):
        (apart if distances[k, apart].min(initial=np.inf) > least else close).append(k)
    return candidates[(apart + close)[:pivots]]


def _places(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Place of each pivot in each vector's order; ``posted`` for all that are further away."""
    distances = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    order = np.argsort(distances, axis=1, kind="stable")[:, :posted]
    places = np.full(distances.shape, posted, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return places


def _inverted(places: np.ndarray, posted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows posted under it, and their places."""
    return [(rows := np.flatnonzero(column < posted), column[rows].astype(np.int32)) for column in places.T]


def build_blocks(rows: DataFrame, pivots: np.ndarray, posted: int = POSTED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (``id``, ``v``) packed in blocks of the index, each in ascending id order."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, block_rows):
                part = batch.slice(k, block_rows)
                ids = part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                vectors = part.column(1).flatten().to_numpy().reshape(len(ids), -1)[order]
                cells = [[len(ids)], [ids[order].tobytes()], [vectors.tobytes()], [_places(vectors, shared.value, posted).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, (pa.int32(), *[pa.binary()] * 3))], ["n", "ids", "vectors", "places"])

    return rows.mapInArrow(pack, BLOCK)


def _opened(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = row[f"{prefix}n"]
    return (
        np.frombuffer(row[f"{prefix}ids"], np.int64),
        np.frombuffer(row[f"{prefix}vectors"], np.float64).reshape(n, -1),
        np.frombuffer(row[f"{prefix}places"], np.int16).reshape(n, -1),
    )


def search_block(queries: tuple, block: tuple, k: int, posted: int, share: float) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest rows of a block for each query, as (query id, id, distance)."""
    ids, vectors, places = block
    lists = _inverted(places, posted)
    # Vectors that see the same pivots first may be many copies of one; they count once.
    leading = np.stack([(places == place).argmax(axis=1) for place in range(min(LEADING, posted))])
    _, different = np.unique(leading, axis=1, return_index=True)
    reranked = min(len(different), max(LEAST_RERANKED, k + 1, int(share * len(different))))
    for query_id, query, seen in zip(*queries):
        # A pivot that only one of the two has posted counts as if it came right after the others'.
        footrule = np.zeros(len(ids), np.int32)
        for pivot in np.flatnonzero(seen < posted):
            rows, at = lists[pivot]
            footrule[rows] += np.abs(at - int(seen[pivot])) - (posted - int(seen[pivot])) - (posted - at)
        footrule += (posted - places.astype(np.int32)).sum(axis=1) if len(lists) <= posted else 0
        near = np.flatnonzero(footrule <= np.partition(footrule[different], reranked - 1)[reranked - 1])  # with all ties
        near = near[ids[near] != query_id]
        distances = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        for row in np.lexsort((ids[near], distances))[:k]:
            yield int(query_id), int(ids[near[row]]), float(distances[row])


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
    posted: int = POSTED,
    share: float = RERANKED_SHARE,
) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each of ``queries``: ``query_id``, ``rank``, the id and ``score`` (Euclidean).

    Every usable row is indexed and met by every query, block by block; only the pivots
    are a bounded choice.  Equal distances rank by id, and a query never finds its own id.  Repeated ids
    are rows like any other.  See ``usable`` for the vectors left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors, id_col, vector_col)
    seen_from = choose_pivots(rows, pivots)
    schema = f"query_id bigint, {id_col} bigint, score double"
    if not len(seen_from):
        return spark.createDataFrame([], "query_id bigint, rank int, " + schema.split(", ", 1)[1])
    posted = min(posted, len(seen_from))
    index = materialise(build_blocks(rows, seen_from, posted), "permutation-index")
    asked = usable(queries, id_col, vector_col).where(F.size("v") == seen_from.shape[1])
    asked = materialise(build_blocks(asked, seen_from, posted, block_rows=512), "permutation-queries")
    numbered = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns), F.monotonically_increasing_id().alias("part"))
    # Each block of the index meets each block of the stated queries.
    parts = numbered.select(F.collect_list("part").alias("parts"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                found = list(search_block(_opened(row, "q_"), _opened(row), k, posted, share))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", id_col, "score"])

    met = index.withColumn("part", F.explode(F.lit(parts.first().parts or []).cast("array<bigint>")))
    pairs = met.repartition(F.hash("ids", "part")).join(F.broadcast(numbered), "part")
    found = pairs.drop("part").mapInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
