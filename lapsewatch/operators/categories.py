"""Service-to-category dimension and the category of each benefit line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import name_key
from lapsewatch.operators.keys import first_per_key
from lapsewatch.params import DEFAULT_CATEGORY

# Largest dimension broadcast to every task; the table is a fixed reference list of a
# few hundred services, and anything larger than this is joined by shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def service_category_dim(categories: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per normalized service name: the first row (by line_no) with a category.

    Rows with a null category are dropped first; a blank category is kept as
    typed.  The dimension carries a broadcast hint when the category table has
    at most ``max_broadcast_rows`` rows (a row count the parquet footers answer
    without reading data); a larger table is joined by shuffle.
    """
    rows = categories.where(F.col("treatment_type").isNotNull()).withColumn(
        "service_key", name_key("service_name")
    )
    first = first_per_key(rows, ["service_key"], [F.col("line_no").asc()])
    dim = first.select("service_key", "service_name", "treatment_type", "line_no")
    small = categories.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    return F.broadcast(dim) if small else dim


def attach_category(lines: DataFrame, dim: DataFrame, name_col: str = "benefit_name") -> DataFrame:
    """Add ``individual_category``: the dimension category of the line's service, else 'Other'.

    A null benefit name has no category and gets 'Other'.
    """
    lookup = dim.select(F.col("service_key").alias("_service_key"), F.col("treatment_type").alias("_category"))
    keyed = lines.withColumn(
        "_service_key", F.when(F.col(name_col).isNotNull(), name_key(name_col))
    )
    return (
        keyed.join(lookup, "_service_key", "left")
        .withColumn("individual_category", F.coalesce(F.col("_category"), F.lit(DEFAULT_CATEGORY)))
        .drop("_service_key", "_category")
    )


def category_lookup(benefit_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Each distinct non-null benefit name with its key and category."""
    names = benefit_lines.where(F.col("benefit_name").isNotNull()).select("benefit_name").distinct()
    return attach_category(names, dim).select(
        "benefit_name", name_key("benefit_name").alias("name_key"), "individual_category"
    )


def category_duplicates(categories: DataFrame, dim: DataFrame) -> DataFrame:
    """Service keys listed more than once, with the category the dimension keeps."""
    keyed = categories.withColumn("service_key", name_key("service_name"))
    dups = keyed.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("treatment_type").alias("categories"),
    ).where(F.col("rows") >= 2)
    chosen = dim.select("service_key", F.col("treatment_type").alias("chosen"))
    return dups.join(chosen, "service_key", "left").select("service_key", "rows", "categories", "chosen")
