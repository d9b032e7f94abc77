"""Hash tree, vector codes and pieces against plain restatements, on small made-up tables with odd rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lapsewatch.llm import codebooks, merkle, pieces

ODD = [None, "", " ", "  a  b ", "\t\nX\x00y", "▁under▁", "漢字 🙂 é", "<s> </s> <0x41>", "ab" * 20_000, "long words " * 30_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes):
    """The root of ``nodes``, and for each of them its siblings on the way there."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 16 * 16
            beside[k].append((nodes[run:place], nodes[place + 1 : run + 16]))
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], beside


def test_every_leaf_folds_to_the_root(spark):
    rng = random.Random(1)
    sources = ["big"] * 300 + ["one"] + ["seventeen"] * 17 + [None] * 16 + ["é"] * 2 + [f"s{k:02}" for k in range(20)] + [""]
    rows = [(i, f"Text {i % 50}", s, rng.choice(["en", None]), i) for i, s in enumerate(sources)]
    rows += [(400, None, "big", None, None), (400, "Same id", "big", None, None), (5, "Text 5", "big", "en", 5), (5, "Text 5", "big", "en", 5), (None, "no id", "big", "en", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    extra = docs.withColumns({name: F.lit(name) for name in ("tree", "size", "digest", "members", "root")})
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.verify_documents(extra.repartition(7), received={"text": lower}).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(field, (r[0], r[2], r[3], r[4], text))))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
    trees = {s: grown([leaf(r, r[1]) for r in groups[s]]) for s in order}
    root, above = grown([trees[s][0] for s in order])
    expected = []
    for s, over in zip(order, above):
        for r, own in zip(groups[s], trees[s][1]):
            received = leaf(r, r[1].lower() if r[1] and r[0] is not None and r[0] % 3 == 0 else r[1])
            for left, right in own + over:
                received = sha("".join([*left, received, *right]))
            proof = sha("".join("".join(left + right) for left, right in own + over))
            expected.append((r[0], leaf(r, r[1]), trees[s][0], root, proof, received, received == root))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r.verified for r in found} == {True, False}


def test_one_document_is_its_own_root(documents):
    row = merkle.verify_documents(documents([(1, "only")])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")


def codes_by_hand(vectors, parts, entries, rounds):
    """Python's whole numbers: vectors by id, in order."""
    whole = {i: [int(np.floor(float(x) * 4096)) for x in v] for i, v in vectors}
    width = len(vectors[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for v in list(whole.values())[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((distance(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for v in whole.values():
            for p in range(parts):
                members[p][nearest(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(*pair)] for pair in zip(books, members)]
    found = {i: [nearest(v, p) for p in range(parts)] for i, v in whole.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("scale", [1, 30_000])
def test_codes_equal_those_of_unbounded_integers(spark, scale):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.normal(size=16) * scale).tolist()) for i in range(150)] + [(200, [0.0] * 16), (201, [1.0] * 16), (202, [1.0] * 16)]
    odd = [(7, None), (1, [None] * 16), (2, [float("nan")] * 16), (3, [float("inf")] + [0.0] * 15), (4, [1.0]), (5, [1e300] * 16), (6, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, codes string, error int")
    table = table.withColumnRenamed("error", "others").repartition(5)
    length = codebooks.vector_length(table)
    books = codebooks.learn_codebooks(table, length, parts=4, entries=8, rounds=4)
    found = codebooks.encode_vectors(table.drop("codes"), books, length).collect()
    expected_books, expected = codes_by_hand(vectors, 4, 8, 4)
    assert books.tolist() == expected_books
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found} == expected


def test_products_of_long_numbers_are_exact():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(2**29), 2**29, (6, 9)), rng.integers(-(2**29), 2**29, (5, 9))
    assert codebooks.exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_no_vectors_and_no_documents(spark, documents):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    length = codebooks.vector_length(none)
    assert codebooks.encode_vectors(none, codebooks.learn_codebooks(none, length), length).count() == 0
    assert merkle.verify_documents(documents([])).count() == 0
    assert pieces.decode_texts(pieces.encode_texts(documents([]))).count() == 0


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_pieces_equal_the_library(documents, library):
    rng = random.Random(2)
    letters = "abeinst  \n,.'é漢▁" + "".join(map(chr, range(0x1F600, 0x1F605)))
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(600)]
    encoded = pieces.encode_texts(documents([*enumerate(texts), (None, "no id"), (0, "id twice")]))
    found = {r.doc_id: r for r in pieces.decode_texts(encoded).where("text <> 'id twice'").collect() if r.doc_id is not None}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (found[i].ids, found[i].text) == (ids, library.decode(ids)), text


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(3)
    rows = [(i, [rng.choice([rng.randrange(260), rng.randrange(32_000)]) for _ in range(rng.randint(0, 9))]) for i in range(2000)]
    table = spark.createDataFrame([*rows, (5000, None)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in pieces.decode_texts(table).collect()}
    assert found == {i: library.decode(ids) for i, ids in rows} | {5000: ""}


def test_other_kinds_of_vocabularies_are_refused(tmp_path):
    with pytest.raises(Exception):
        pieces.PieceCoder(b"not a vocabulary")
