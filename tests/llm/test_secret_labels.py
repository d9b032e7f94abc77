"""Labels made from evidence: credentials of any format and length are learnt, bare hashes stay open."""

import base64
import hashlib
import random

from lapsewatch.llm import jobs, pii, secret_labels, secret_scan
from lapsewatch.llm.store import shared_path


def test_credentials_of_any_format_are_found(spark):
    rng = random.Random(3)
    # Made-up credentials and long words.
    digest = lambda i, k: hashlib.sha256(f"{k}:{i}".encode()).digest()
    keys = lambda i: [
        digest(i, 0).hex()[:40],
        digest(i, 1).hex()[:40].upper(),
        base64.b64encode(digest(i, 2)).decode().rstrip("="),
        "ghp_" + digest(i, 3).hex()[:36],
        digest(i, 4).hex()[:4] + "hu" + digest(i, 4).hex()[4:6],  # eight characters
    ]
    long_word = lambda: "".join(rng.choice(["tion", "ing", "er", "and"]) for _ in range(7))
    names = ["token", "TOKEN", "api_key", "secret", "password"]
    rows = [(5 * i + k, f'some {long_word()} and {names[k]} = "{key}" then {long_word()}', "a") for i in range(60) for k, key in enumerate(keys(i))]
    folder = shared_path(spark, "made-up-secrets")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    found = jobs.document_secrets(spark, folder).collect()
    assert sorted((r.doc_id, r.word_no) for r in found) == [(row[0], 5) for row in rows]


def test_short_values_are_candidates_only_behind_a_credential_name(documents):
    # Made-up credentials.
    docs = documents([(1, 'password = "hunter2!" and more = "hunter3"'), (2, '{"user":"jo","pwd":"a1b2","token":"x9"}'), (3, "see: this"), (4, None)])
    found = {(r.doc_id, r.word_no, r.value): r.before for r in secret_scan.candidates(docs).collect()}
    assert found == {(1, 2, "hunter2!"): 'password = "', (2, 0, "a1b2"): '  {"user":"jo","pwd":"', (2, 0, "x9"): '  {"user":"jo","pwd":"a1b2","token":"'}


def test_candidates_of_a_long_text_stay_small(documents):
    # Made-up credentials, one in each of very many words.
    n = 40_000
    found = secret_scan.candidates(documents([(1, "key=a1 " * n)]))
    row = found.selectExpr("count(*) as found", "max(word_no) as last", "max(length(before)) as longest").first()
    assert (row.found, row.last, row.longest) == (n, n - 1, len("key=a1 key=a1 key="))


def test_a_bare_hash_gets_no_label(documents):
    value = hashlib.sha1(b"made up").hexdigest()
    texts = [f"see {value} for it", f"commit: {value}", f"token: {value}", "internationalization", "key: 1234567890123456789"]
    found = secret_scan.candidates(documents(enumerate(texts))).select("doc_id", secret_labels.is_secret().alias("label")).collect()
    assert {r.doc_id: r.label for r in found} == {0: None, 1: False, 2: True, 3: False, 4: None}


def test_names_of_two_letters_can_give_people_away(documents):
    rng = random.Random(7)
    filler = lambda n: " ".join("".join(rng.choice("abcdeo") for _ in range(rng.randint(3, 7))) for _ in range(n))
    # Made up: a short name that only ever stands by one address.
    told = [(i, f"{filler(5)} Li li@mail.example.com {filler(5)}") for i in range(6)]
    docs = documents([*told, *((10 + i, filler(30)) for i in range(60)), (99, "Ask Li about it")])
    clean = {r.doc_id: r.text for r in pii.redact(docs, pii.find_personal_data(docs)).collect()}
    assert clean[99] == "Ask [term] about it" and not any(" Li " in text for text in clean.values())
