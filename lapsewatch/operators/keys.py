"""Keep-first and key helpers shared by the cleaning and matching steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def invoice_key(c: Column | str = "invoice_no") -> Column:
    """Non-null stand-in for an invoice number: null numbers share the key 'n'.

    Joining on it with plain equality matches a null number to a null number,
    while grouping and partitioning stay on one ordinary column.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("v"), col), F.lit("n"))


NULL_INVOICE_KEY = "n"

# Rows of one key that a task joins without trouble; only larger keys are cut into pieces.
WHOLE_KEY_ROWS = 1_000_000
# A key is also left whole if it holds less than this share of all rows.
LARGEST_KEYS = 200


@dataclass(frozen=True)
class LargeKeys:
    """Keys too large for one task, and the number of pieces that each is cut into.

    A key is known by the hash of its ``columns``.  If another key has the same hash it is cut
    as well, which changes no result.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    def number(self) -> Column:
        """Pieces of a row's key: 1 for all but the large ones."""
        known = F.create_map(*(F.lit(v) for item in self.pieces.items() for v in item))
        return F.coalesce(F.try_element_at(known, F.xxhash64(*self.columns)), F.lit(1))

    def with_those_of(self, other: "LargeKeys") -> "LargeKeys":
        """Large keys of either table, for a join whose rows stem from both."""
        both = {key: max(self.pieces.get(key, 1), other.pieces.get(key, 1)) for key in {*self.pieces, *other.pieces}}
        return LargeKeys(self.columns, both)


def large_keys(rows: DataFrame, *keys: Sequence[str], whole_rows: int = WHOLE_KEY_ROWS) -> list[LargeKeys]:
    """The large keys of ``rows`` for each of the given lists of columns, from one pass.

    Each task sums up its rows in a sketch of frequent items and the sketches are merged, so
    nothing is shuffled by key.  An export that is no larger than a whole key is not read:
    its row count stands in its footers.
    """
    total = rows.count()
    if total <= whole_rows:
        return [LargeKeys(tuple(columns), {}) for columns in keys]
    sketch = "approx_top_k(xxhash64({}), {}, 10000)"
    found = rows.agg(*(F.expr(sketch.format(", ".join(columns), LARGEST_KEYS)).alias(f"k{n}") for n, columns in enumerate(keys))).first()
    piece = max(whole_rows, total // LARGEST_KEYS)
    return [
        LargeKeys(tuple(columns), {item["item"]: -(-item["count"] // piece) for item in items if item["count"] > piece})
        for columns, items in zip(keys, found)
    ]


def salted_join(
    big: DataFrame, small: DataFrame, key: str | Sequence[str], spread_by: Column, large: LargeKeys | None, how: str = "inner"
) -> DataFrame:
    """Join a large side to a side holding few rows per key, cutting the ``large`` keys.

    ``how`` is ``inner``, ``left`` or ``left_anti`` (the large side is the left
    side); every large-side row meets exactly the small-side rows of its key,
    so the result is that of the plain join.  The rows of a large key are dealt to its
    pieces by ``spread_by``, and its few small-side rows are repeated for each piece.
    Without large keys this is the plain join.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    key = [key] if isinstance(key, str) else list(key)
    if large is None or not large.pieces:
        return big.join(small, key, how)
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), large.number().cast("bigint") - 1))
    left = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), large.number()).cast("bigint"))
    return left.join(small.withColumn("_salt", salts), [*key, "_salt"], how).drop("_salt")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in the given order (``row_number() = 1``).

    Spark plans this as a window group limit on both sides of the exchange it
    inserts, so each map task already keeps one row per key before the shuffle
    and a key held by a third of the rows never reaches one task whole.  Call it
    on input that is not already partitioned by a prefix of the key, or the
    exchange (and with it the map-side limit) is skipped.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
