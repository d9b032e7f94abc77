"""Secrets in texts, with a random forest that removes false positives, in DataFrame operations only.

Any long run of key characters may be a credential, and most are not: long words,
identifiers, hashes of files.  The forest learns from findings that were labelled before and
looks at the candidate's length and changes between kinds of characters, how much of it common words
cover, the source it comes from and the words before it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import materialise, shared_path

#: Every run of these characters in a word, from this length on, is a candidate.
CANDIDATE = "[A-Za-z0-9+/_\\-]{16,}"
#: Words that announce a credential.
ANNOUNCING = "(?i)(pass|pwd|token|secret|key|auth|cred|bearer)"
#: An assignment, with the name before it.  What follows is a candidate however short it is.
ASSIGNMENT = ANNOUNCING + "[A-Za-z0-9_.\\-]*[\"'`\\]]*[ ]*[=:][=:> \"'`]*"
#: What can be assigned: all up to a quote, comma, bracket or the end of the word.
ASSIGNED = "[^\\s\"'`,;<>(){}\\[\\]]+"
#: Frequent words of the corpus that count as its dictionary, and their letters.
DICTIONARY_WORDS = 200
DICTIONARY_WORD = "^[a-z]{3,10}$"
#: Labelled findings used for fitting.
FITTED_ROWS = 20_000
TREES, DEPTH = 30, 8

#: Number of a word's first short value, beyond those of its runs.
SHORT_RUNS = 1 << 30

FEATURES = ["length", "digits", "capitals", "changes", "covered", "announced", "assigned", "quoted", "path"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every candidate: the id, ``word_no`` and ``run_no`` in that word (both from 0), ``value``, ``source`` and the text ``before`` it.

    The first run of a word has two words and the start of its own before it, a later one the run before
    and what stands between them; so a word of many runs, such as a line of JSON, stays of its own size.
    Values assigned to a credential's name that hold no such run follow, with ``run_no`` from SHORT_RUNS on.
    """
    # Each word comes with the two before it; the whole list beside every word would grow with the square of a text.
    words, earlier = F.split(text_col, "[\\x20\\x09-\\x0D]+"), lambda k: F.concat(F.array(*[F.lit("")] * k), F.col("words"))
    split = lambda rows: rows.select(F.col(id_col), F.col(source_col).cast("string").alias("source"), words.alias("words"))
    zipped = F.arrays_zip(F.col("words").alias("word"), earlier(1).alias("last"), earlier(2).alias("last_but_one"))
    place = lambda rows: split(rows).select(id_col, "source", F.posexplode(zipped).alias("word_no", "at")).select(id_col, "source", "word_no", "at.*").where("word is not null")
    lead = F.concat_ws(" ", "last_but_one", "last", F.lit(""))
    # A value stands behind its name in the same word, or starts the word after an assignment.
    behind = F.regexp_extract_all("word", F.lit(f"{ASSIGNMENT}({ASSIGNED})"), F.lit(2))
    starts = F.when(lead.rlike(ASSIGNMENT + "$"), F.array(F.regexp_extract("word", f"^[\"'`]*({ASSIGNED})", 1)))
    brief = lambda value: (value != "") & ~value.rlike(CANDIDATE)
    short = (
        place(docs.where(F.col(text_col).rlike(ASSIGNMENT))).where(F.col("word").rlike("[=:]") | F.col("last").rlike("[=:][=:>\"'`]*$"))
        .select(id_col, "word_no", "source", "word", lead.alias("lead"), F.posexplode(F.filter(F.concat(F.coalesce(starts, F.array().cast("array<string>")), behind), brief)).alias("run_no", "value"))
        .select(id_col, "word_no", (F.col("run_no") + SHORT_RUNS).alias("run_no"), "value", "source", F.concat("lead", F.expr("substring_index(word, value, 1)")).alias("before"))
    )
    long = (
        place(docs).where((F.length("word") >= 16) & F.col("word").rlike(CANDIDATE))
        .select(id_col, "source", "word_no", lead.alias("lead"), F.split("word", CANDIDATE).alias("gaps"), F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("runs"))
        .withColumn("leads", F.concat(F.array("lead"), "runs"))
        .select(id_col, "source", "word_no", F.posexplode(F.arrays_zip("leads", "gaps", "runs")).alias("run_no", "run"))
        .where("run.runs is not null")
        .select(id_col, "word_no", "run_no", F.col("run.runs").alias("value"), "source", F.concat("run.leads", "run.gaps").alias("before"))
    )
    return long.union(short)


def common_words(docs: DataFrame, text_col: str = "text", limit: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of all texts, as the dictionary of the corpus."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[\\x20\\x09-\\x0D]+")).alias("word")).where(F.col("word").rlike(DICTIONARY_WORD))
    return [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit).collect()]


def _described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the columns of FEATURES."""
    value = F.col("value")
    share = lambda kept: F.length(F.regexp_replace(value, kept, "")) / F.length(value)
    longest_first = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    before = F.col("before")
    return found.withColumns(
        {
            "length": F.length(value).cast("double"),
            "digits": share("[^0-9]"),
            "capitals": share("[^A-Z]"),
            "changes": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / F.length(value),
            "covered": 1 - F.length(F.regexp_replace(F.lower(value), longest_first, "")) / F.length(value),
            "announced": before.rlike(ANNOUNCING).cast("double"),
            "assigned": before.rlike("[=:][\\s\"']*$").cast("double"),
            "quoted": before.rlike("[\"'`]$").cast("double"),
            "path": F.pmod(F.xxhash64("source"), F.lit(64)).cast("double"),
        }
    )


def scan_secrets(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Every candidate of ``docs`` with ``probability``, the forest's estimate that it is a secret.

    ``findings`` are labelled candidates: the columns of ``candidates`` and ``is_secret``;
    FITTED_ROWS of them, chosen by hash, are used.  Without secrets or without other findings among them nothing
    can be told apart, and the probability is that of the label, or one half without labels.  Null texts have no
    candidates; repeated rows give repeated findings.
    """
    found = materialise(candidates(docs, id_col, text_col, source_col), "secret-candidates")
    return judge(found, findings, common_words(docs, text_col), id_col)


def judge(found: DataFrame, findings: DataFrame, dictionary: list[str], id_col: str = "doc_id") -> DataFrame:
    """``scan_secrets`` for candidates that are at hand."""
    labelled = findings.where("is_secret is not null and value is not null").orderBy(F.xxhash64("value", "before"), "value", "before").limit(FITTED_ROWS)
    known = materialise(_described(labelled.withColumn("label", F.col("is_secret").cast("double")), dictionary), "secret-findings")
    columns = [id_col, "word_no", "run_no", "value", "source", "before"]
    labels = [row.label for row in known.select("label").distinct().collect()]
    if len(labels) < 2:
        return found.select(*columns, F.lit(labels[0] if labels else 0.5).alias("probability"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(assemble.transform(known))
    # A fitted forest keeps the session that trained it, which cannot always be sent to tasks; a loaded one does not.
    path = shared_path(found.sparkSession, "secret-forest")
    fitted.save(path)
    forest = RandomForestClassificationModel.load(path)
    judged = forest.transform(assemble.transform(_described(found, dictionary)).drop("probability"))
    return judged.select(*columns, vector_to_array("probability")[1].alias("probability"))
