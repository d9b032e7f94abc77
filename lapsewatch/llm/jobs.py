"""One ``(spark, data_dir)`` function per corpus query; each applies its operator to whole tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import codebooks, decontaminate, mixing, neighbours, pieces, pii, quality, repeats, secret_labels, secret_scan, simhash, token_counts, token_files
from lapsewatch.llm.store import broadcast_if_small, materialise, shared_path

#: Tokens that fit a training sequence.
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most two differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files, read them back and digest each document's ids."""
    path = shared_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def mixed_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document; sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.repeating_weights(docs, [1, 2, 3]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item, and which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic, with both probabilities; a source is a host, its languages are the paths."""
    scores = quality.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.where("junk <= 0.5 and toxic <= 0.5").select("doc_id", "junk", "toxic")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, pii.KINDS)), s["kind"] + 1), s["start"], s["end"])
    number = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{pii.KINDS[k]}")
    base = F.filter("spans", lambda s: s["kind"] != pii.KINDS.index("term"))
    return found.select(
        "doc_id",
        *map(number, range(4)),
        F.sha2(F.array_join(F.transform(base, name), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", name), ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in a 100-byte passage seen earlier, and a digest of the others."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge-type vocabulary, decode the ids and digest both."""
    spelled = pieces.decode_texts(pieces.encode_texts(_table(spark, data_dir, "documents")))
    return spelled.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 8 bytes for every embedding, its error, the error of all embeddings with its label, and the codebooks' digest."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    length = codebooks.vector_length(vectors)
    books = codebooks.learn_codebooks(vectors, length, parts=8, entries=16, rounds=6)
    coded = materialise(codebooks.encode_vectors(vectors, books, length), "codes")
    numbers = ",".join(map(str, codebooks.entry_numbers(books, length)))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: where they stand, a digest of the value, and the forest's probability."""
    docs = _table(spark, data_dir, "documents")
    found = materialise(secret_scan.candidates(docs), "secret-candidates")
    judged = secret_scan.judge(found, secret_labels.labelled_findings(found), secret_scan.common_words(docs)).where("probability > 0.5")
    return judged.select("doc_id", "word_no", "run_no", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability")
