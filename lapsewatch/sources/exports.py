"""Scanning the raw exports.

Every business column is kept as text: the jobs clean and type cells
explicitly, so no reader-side inference can turn ``00123`` into ``123`` or an
ambiguous date into the wrong one.  Parquet tables are read directly (filters and
column pruning reach the scan); CSV and JSON exports are read with every column
as a string.  Each export carries ``line_no``, its file order, which decides every
"first row" rule; exports without one get it from the place of each row in their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Logical names of the exports a report run reads, mapped to their file stems.
EXPORT_TABLES = {
    "visits": "guest_visits",
    "invoices": "package_invoices",
    "benefits": "benefit_lines",
    "categories": "service_categories",
    "register": "package_register",
}

# Whole-cell tokens that spreadsheet readers treat as missing values.
NA_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _path(data_dir: str, stem: str, fmt: str) -> str:
    return f"{data_dir.rstrip('/')}/{stem}.{fmt}"


def read_export(
    spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet", line_breaks: bool = True
) -> DataFrame:
    """Read one export (``table`` is a file stem such as ``guest_visits``), stored as a file or a folder of files.

    A CSV file whose cells may hold line breaks is read by one task; set ``line_breaks``
    to False for exports that have none, and large files are split.
    """
    path = _path(data_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.csv(path, header=True, inferSchema=False, multiLine=line_breaks, escape='"')
    elif fmt == "json":
        df = spark.read.option("primitivesAsString", "true").json(path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    if "line_no" not in df.columns:
        df = with_file_order(df)
    return df


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``line_no``: rows counted from 0 through all files, in the order of their paths.

    A file is read in pieces.  Row ids rise within a piece, so a piece's rows are
    counted once and its ids are moved behind those of all earlier pieces.
    """
    piece = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_piece")
    placed = df.select("*", piece, F.monotonically_increasing_id().alias("_at"))
    pieces = placed.groupBy("_piece").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    moves = pieces.select("_piece", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_move"))
    return placed.join(moves, "_piece").withColumn("line_no", F.col("_at") + F.col("_move")).drop("_piece", "_at", "_move")


def read_exports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All exports of a report run, keyed by logical name (lazy; nothing is read yet)."""
    return {name: read_export(spark, data_dir, stem, fmt) for name, stem in EXPORT_TABLES.items()}


def drop_empty_rows(df: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Drop rows whose every cell (besides ``keep`` columns such as the file order) is null.

    Spreadsheet exports often end with blank rows; they carry no guest, invoice
    or balance and would only inflate row counters.
    """
    cells = [F.col(f"`{c}`").isNull() for c in df.columns if c not in keep]
    if not cells:
        return df
    all_null = cells[0]
    for cell in cells[1:]:
        all_null = all_null & cell
    return df.where(~all_null)


def null_na_words(df: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Turn whole-cell NA words into nulls in every string column, as spreadsheet readers do."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in keep or field.dataType.simpleString() != "string":
            cols.append(F.col(f"`{name}`"))
        else:
            c = F.col(f"`{name}`")
            cols.append(F.when(c.isin(*NA_WORDS), F.lit(None).cast("string")).otherwise(c).alias(name))
    return df.select(*cols)
