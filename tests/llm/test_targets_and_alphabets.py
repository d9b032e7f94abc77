"""Mixes meet their targets whatever the lengths, and benchmark words are found in all alphabets; all texts are made up."""

import random
import re

from pyspark.sql import functions as F

from lapsewatch.llm import decontaminate, mixing


def taken_by_source(docs, weights):
    rows = mixing.mix_sources(docs, mixing.repeating_weights(docs, weights)).collect()
    found = {}
    for r in rows:
        total, _, _ = found.get(r.source, (0, 0, 0))
        found[r.source] = (total + r.copies * r.size, r.target, r.source_size)
        assert 0 <= r.copies <= 3
    return rows, found


def test_a_very_long_document_does_not_spoil_its_source(documents):
    rng = random.Random(3)
    lengths = {"a": [20_000, *(rng.randint(5, 60) for _ in range(1500))], "b": [rng.randint(1, 900) for _ in range(200)], None: [7] * 300}
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s, ns in lengths.items() for n in ns)]
    _, found = taken_by_source(documents(rows), [1, 2, 3])
    for source, (taken, target, _) in found.items():
        assert abs(taken - target) <= max(0.01 * target, min(lengths[source])), source


def test_rows_of_two_sources_stay_rows_of_their_own(documents):
    rows, found = taken_by_source(documents([(1, "one two", "a"), (1, "one two", "b"), (2, "three", "b")]), [1, 1])
    assert len(rows) == 3 and {s: size for s, (_, _, size) in found.items()} == {"a": 2, "b": 3}


def test_windows_in_many_alphabets_equal_brute_force(spark, documents):
    rng = random.Random(11)
    vocabulary = ["ΣΑΣ", "ΕΝΑ", "σας", "İZMİR", "Straße", "ÉTÉ", "и", "МИР", "漢字", "word", "Word", "x9"]
    phrase = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(0, "ΣΑΣ ΕΝΑ"), *((k, " ".join(phrase(3))) for k in range(1, 25))]
    rows = [(0, "ΣΑΣ.ΕΝΑ")] + [(i, "".join(w + rng.choice([" ", ".", ", ", "'"]) for w in phrase(60))) for i in range(1, 60)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    expected = {}
    for i, text in rows:
        ws, hit = split(text), set()
        for _, item in items:
            w = split(item)
            hit |= {at + k for at in range(len(ws) - len(w) + 1) if ws[at : at + len(w)] == w for k in range(len(w))}
        expected[i] = len(hit)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(rows).withColumn("text_hash", F.lit(1))
    found = decontaminate.contamination(docs, benchmark, window=10).collect()
    assert {r.doc_id: r.n_hit for r in found} == expected and expected[0] == 2
    assert {r.doc_id for r in decontaminate.clean_documents(docs, benchmark).collect()} == {i for i, n in expected.items() if n == 0}
