"""Token counts per document, without shuffling a single word.

Two tiers answer a word's number of tokens: a table of the corpus's most frequent
words, broadcast to every task, and the worker's own cache, which encodes a word
the first time it meets it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.tokenizing import LONGEST_CACHED, default_tokenizer, read_tokenizer, text_coder
from lapsewatch.llm.workers import ship_package

#: Entries of the broadcast table: at most 50,000 words of 64 bytes.
FREQUENT_WORDS = 50_000
#: Words a task reports for that table, and words it counts before it drops the rarest half.
REPORTED_WORDS = 5_000
COUNTED_WORDS = 300_000


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update((text.as_py() or b"").split())
            if len(seen) > COUNTED_WORDS:
                seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
    top = [(w, n) for w, n in seen.most_common(REPORTED_WORDS) if n > 1 and len(w) <= LONGEST_CACHED]
    yield pa.RecordBatch.from_pydict(
        {"word": pa.array([w for w, _ in top], pa.binary()), "n": pa.array([n for _, n in top], pa.int64())}
    )


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = FREQUENT_WORDS) -> list[bytes]:
    """The corpus's most frequent words; every text is read, and each task reports only its own top words.

    The list decides how fast later lookups are, never what they return.
    """
    reported = docs.select(F.col(text_col).cast("binary")).mapInArrow(_frequent_in_task, "word binary, n bigint")
    top = reported.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [bytes(row.word) for row in top.collect()]


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal the library's own for the whole text, without begin or end tokens;
    special strings inside a text count as the library's default has it.  A null or
    empty text has no bytes and no tokens; a null or repeated id keeps its row;
    further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = read_tokenizer(tokenizer_file or default_tokenizer())
    coder = text_coder(spec)
    table = {word: coder.lengths.encoded(word) for word in frequent_words(docs, text_col)} if coder.by_word else {}
    shared = spark.sparkContext.broadcast((spec, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, table = shared.value
        coder = text_coder(spec)
        coder.lengths.update(table)
        for batch in batches:
            sizes, counts = [], []
            for text in batch.column(1):
                text = text.as_py() or b""
                sizes.append(len(text))
                counts.append(coder.count(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
