"""Corpus operators against brute force and round trips, on small made-up texts with odd rows."""

import random
import re
import zlib
from array import array

import numpy as np
import pytest
import xxhash

from lapsewatch.llm import decontaminate, mixing, neighbours, pii, quality, repeats, secret_scan, simhash, token_counts, token_files, tokenizing
from lapsewatch.llm.store import shared_path

ODD_TEXTS = [None, "", " \n", "one", "ONE", "one two", "Éá ß İ 你好 <|endoftext|>x don't", "a" * 3000, "x y " * 5000, "x y " * 5000]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeo") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, rng.randint(5, 120)) for _ in range(25)]
    near = [t.replace("a", "e", 1) for t in base[:10]]
    return list(enumerate(ODD_TEXTS + base + near + base[:5])) + [(None, "no id"), (None, base[0])]


def by_id(df):
    return {row.doc_id: row for row in df.collect() if row.doc_id is not None}


def test_fingerprints_and_groups_equal_brute_force(documents, texts):
    def expected(text):
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(ws[i : i + 3]), 42) for i in range(max(1, len(ws) - 2))] if ws else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(documents(texts)))
    prints = {i: expected(t) for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along all links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    # A row without an id may connect groups, but names none.
    assert {i: r.component_id for i, r in found.items()} == group


def test_one_document_of_each_group_stays(documents):
    rows = [(3, "a b c d"), (1, "a b c d"), (2, "q r s t u"), (2, "q r s t u"), (None, "v w x y z"), (4, None), (5, "")]
    kept = simhash.first_of_each_group(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [(0, "v w x y z"), (1, "a b c d"), (2, "q r s t u")]
    assert [r.doc_id for r in kept if not r.text] == [4]


def test_token_counts_and_files_equal_the_tokenizer(spark, documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer())
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    docs = documents(texts)
    counted = by_id(token_counts.count_tokens(docs))
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(ids(t)) for i, t in texts if i is not None}
    path = shared_path(spark, "files")
    token_files.write_token_files(docs, path, files=3)
    read = by_id(token_files.read_token_files(spark, path))
    start = sum(len(ids(t)) + 1 for i, t in texts if i is None)
    for i, text in sorted((i, t) for i, t in texts if i is not None):
        expected = array("I", [*ids(text), 1])
        assert (read[i].start, read[i].n_tokens, read[i].ids_crc32) == (start, len(expected), zlib.crc32(expected))
        start += len(expected)


def test_damaged_token_block_is_found():
    ids = np.random.default_rng(1).integers(0, 5000, 70_000).astype(np.uint32) ** 2 % 4999
    codec = token_files.IdCodec(token_files.scaled_counts(np.bincount(ids)))
    states, coded = codec.encode(ids)
    assert (codec.decode(len(ids), states, coded) == ids).all()
    with pytest.raises((ValueError, IndexError)):
        codec.decode(len(ids), states, coded[:400] + b"\xff\x00\xff\x00" + coded[404:])


def test_mix_meets_targets_with_whole_documents(spark, documents):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(1, 40)), rng.choice(["a", "a", "a", "b", "ç", None])) for i in range(600)] + [(600, None, "a"), (601, "", "empty")]
    docs = documents(rows)
    weights = mixing.repeating_weights(docs, [1, 2, 3])
    mixed = mixing.mix_sources(docs, weights).collect()
    assert {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(5), weights).collect()}
    for source in ("a", "b", "ç", None, "empty"):
        part = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in part) - part[0].target) <= max(r.size for r in part)
        assert all(r.copies <= 3 for r in part) and part[0].target <= 3 * part[0].source_size + 1e-6
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(sum(r.size for r in mixed))
    assert mixing.mixed_documents(docs, weights).count() == sum(r.copies for r in mixed)


def test_benchmark_windows_equal_brute_force(spark, documents, texts):
    rng = random.Random(9)
    passages = [words(rng, n) for n in (12, 30, 4, 10)]
    rows = texts + [(100 + k, f"{words(rng, 5)}, {p.upper()}! {words(rng, 3)} {p}") for k, p in enumerate(passages)]
    items = list(enumerate([*passages, passages[0], "", None, "!!"]))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = by_id(decontaminate.contamination(documents(rows), spark.createDataFrame(items, "item_id long, text string")))
    for i, text in rows:
        if i is None:
            continue
        ws, hit, names = split(text), set(), set()
        for item, passage in items:
            ps = split(passage)
            for window in [ps[k : k + 10] for k in range(max(1, len(ps) - 9))] if ps else []:
                for at in range(len(ws) - len(window) + 1):
                    if ws[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(ws), len(hit), sorted(names))


def test_proximity_matches_allow_moved_words(spark, documents):
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = documents([(1, "alpha beta gamma delta"), (2, "alpha so beta gamma delta"), (3, "gamma and nothing else")])
    found = by_id(decontaminate.benchmark_matches(docs, item, window=4, slack=1))
    assert found[1].spans and 3 not in found
    assert found[2].near_spans and not found[2].spans


def test_personal_data_is_found_by_pattern_and_by_company(documents):
    rng = random.Random(4)
    told = [(i, f"{words(rng, 6)} nightingale jo@mail.example.com {words(rng, 4)}") for i in range(6)]
    others = [(10 + i, words(rng, 30)) for i in range(60)]
    # Made-up numbers: a card that passes the check digit, one that fails, a phone and an address.
    values = [(100, "4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999, 10.0.0.255 and 10.0.0.256"), (101, None), (None, "x@y.zz")]
    docs = documents(told + others + values)
    data = pii.find_personal_data(docs)
    found = by_id(data)
    named = lambda i: [pii.KINDS[s.kind] for s in found[i].spans]
    assert named(100) == ["card", "phone", "ip"] and named(101) == [] and named(10) == []
    assert all(named(i).count("email") == 1 and named(i)[0] == "term" for i, _ in told)
    clean = by_id(pii.redact(docs, data))
    assert "[term] [email]" in clean[0].text and clean[10].text == others[0][1] and clean[101].text is None


def test_telling_terms_are_found_wherever_they_stand(documents):
    rng = random.Random(14)
    # Made up: a name that stands by an address, far from it in the same text, and in a text without it.
    told = [(i, f"nightingale jo@mail.example.com {words(rng, 60)} Nightingale") for i in range(6)]
    others = [(10 + i, words(rng, 30)) for i in range(60)]
    docs = documents([*told, *others, (100, f"{words(rng, 5)} nightingale, {words(rng, 5)}")])
    clean = by_id(pii.redact(docs, pii.find_personal_data(docs)))
    assert not [i for i, r in clean.items() if "nightingale" in r.text.lower()]
    assert clean[100].text.count("[term]") == 1 and all(clean[i].text == text for i, text in others)


def test_repeated_passages_equal_brute_force(documents, texts):
    seen, expected = set(), {}
    rows = [r for r in texts if r[0] is not None]
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    found = by_id(repeats.remove_repeats(documents(rows).repartition(4)))
    assert {i: bytes(r.kept) for i, r in found.items()} == expected


def test_rows_given_twice_are_one_document(documents):
    rng = random.Random(12)
    long, other = words(rng, 80), words(rng, 80)
    found = repeats.remove_repeats(documents([(1, long), (1, long), (2, long), (None, other), (None, other), (3, "short")]).repartition(4)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [(0, other), (0, other), (1, long), (1, long), (2, ""), (3, "short")]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    vectors = np.r_[rng.normal(size=(1500, 16)), np.ones((300, 16)) + rng.normal(size=(300, 16)) / 100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        hits += len(set(np.argsort(distances)[:10]) & set(part.vec_id))
        assert part.sort_values("rank").score.is_monotonic_increasing
    assert found.query_id.nunique() == 18 and hits >= 0.9 * 180


def test_classifier_on_held_out_documents(spark, documents):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        text = words(rng, rng.randint(20, 80))
        kind = i % 6
        # Made up: junk shouts and repeats, toxic texts hold an insult.
        text = text.upper().replace(" ", "!! ") if kind == 0 else f"{text} dunderhead {words(rng, 5)}" if kind == 1 else text
        rows.append((i, text, f"host{i % 7}"))
        labels.append((i, int(kind != 0), int(kind == 1)))
    known = spark.createDataFrame(labels[:600] + [(None, 1, 0), (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(documents(rows + [(901, None)]), known).collect()}
    right = sum((i in kept) == (q == 1 and t == 0) for i, q, t in labels[600:])
    assert right >= 0.97 * 300


def test_small_vocabulary_is_seen_after_a_normal_start(spark, documents):
    rng = random.Random(10)
    vocabulary = words(rng, 3000).split()
    normal = lambda n: " ".join(rng.choices(vocabulary, k=n))
    # Made-up junk: the same dozen words in any order, other ones in each text.
    junk = lambda n: " ".join(rng.choices(rng.sample(vocabulary, 12), k=n))
    rows = [(i, junk(rng.randint(100, 900)) if i % 3 == 0 else normal(rng.randint(100, 900))) for i in range(600)]
    late = [(1000 + i, f"{normal(200)} {junk(1500)}") for i in range(20)] + [(2000 + i, normal(1700)) for i in range(20)]
    known = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(documents(rows + late), known).collect()}
    assert {i for i, _ in late} & kept == {2000 + i for i in range(20)}


def test_forest_tells_secrets_from_long_words(spark, documents):
    rng = random.Random(6)
    # Made-up keys and long words.
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    long_word = lambda: "".join(rng.choice(["tion", "ing", "er", "and"]) for _ in range(7))
    rows = [(i, f'{words(rng, 5)} token = "{key()}" {words(rng, 5)} {long_word()} end') for i in range(200)] + [(300, None), (301, "")]
    docs = documents(rows)
    findings = secret_scan.candidates(docs.where("doc_id < 100")).selectExpr("*", "value rlike '^[0-9a-f]{40}$' as is_secret")
    judged = secret_scan.scan_secrets(docs.where("doc_id >= 100"), findings).collect()
    assert len(judged) == 200
    assert all((r.probability > 0.5) == bool(re.fullmatch("[0-9a-f]{40}", r.value)) for r in judged)


def test_every_run_of_a_word_is_a_candidate(documents):
    # Made-up identifiers and keys, in texts without spaces.
    one, two = "0123456789abcdef" * 2, "fedcba98" * 5
    docs = documents([(1, f'{{"request_id":"{one}","token":"{two}"}}'), (2, f"a b {one} AWS_SECRET_ACCESS_KEY={two},")])
    found = {(r.doc_id, r.word_no, r.run_no): (r.value, r.before) for r in secret_scan.candidates(docs).collect()}
    assert found == {
        (1, 0, 0): (one, '  {"request_id":"'),
        (1, 0, 1): (two, f'{one}","token":"'),
        (2, 2, 0): (one, "a b "),
        (2, 3, 0): ("AWS_SECRET_ACCESS_KEY", f"b {one} "),
        (2, 3, 1): (two, "AWS_SECRET_ACCESS_KEY="),
    }


def test_operators_take_empty_tables(spark, documents):
    none = documents([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        simhash.near_duplicates(none),
        token_counts.count_tokens(none),
        decontaminate.contamination(none, items),
        mixing.mix_sources(none, mixing.repeating_weights(none, [1])),
        pii.find_personal_data(none),
        repeats.remove_repeats(none),
        quality.good_documents(none, labels),
        neighbours.nearest(vectors, vectors),
        secret_scan.scan_secrets(none, secret_scan.candidates(none).selectExpr("*", "true as is_secret")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
