"""Labels for secret findings where nobody has reviewed any, from evidence around them.

A candidate assigned to a credential's name, or in a format that only credentials have, is a secret.
Words, numbers and values named as something else are not.  Where there is no
evidence, or both kinds, there is no label: a bare hash may be a key or a commit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.secret_scan import ASSIGNMENT

#: Findings that are labelled at most, half of them secrets.
LABELLED = 20_000
#: Formats of cloud keys, GitHub tokens and Slack tokens.
FORMATS = "^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|xox[abeoprs]-[A-Za-z0-9-]{10,})$"
OTHER_NAME = "(?i)(^|[^a-z])(u?u?id|commit|revision|version|digest|checksum|hash|md5|sha[0-9]*|etag|path|file|url|href|src|author)[\"'`\\]]*[ ]*[=:][=:> \"'`]*$"


def is_secret() -> Column:
    """The label of a candidate: true, false, or null where the evidence is unclear."""
    value, before = F.col("value"), F.col("before")
    # Letters that seldom go from small to capital are words; digits alone are numbers.
    words = value.rlike("^[A-Za-z+/_\\-]+$") & (8 * F.regexp_count(value, F.lit("[a-z][A-Z]")) <= F.length(value))
    known = value.rlike(FORMATS)
    secret = before.rlike(ASSIGNMENT + "$") | known
    other = (words & ~known) | value.rlike("^[0-9]+$") | before.rlike(OTHER_NAME)
    return F.when(secret & ~other, True).when(other & ~secret, False)


def labelled_findings(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Up to LABELLED of the candidates with their label, chosen by hash.

    Secrets are rare among candidates, so both labels are taken in equal numbers at most.
    """
    labelled = found.withColumn("is_secret", is_secret())
    order = [F.xxhash64("value", "before"), id_col, "word_no", "run_no"]
    secrets, others = (labelled.where(label).orderBy(*order).limit(LABELLED // 2) for label in ("is_secret", "not is_secret"))
    return secrets.union(others)
