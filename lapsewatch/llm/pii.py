"""Personal data in texts: patterns, and the terms around them that give people away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers; each
different value is a protected entity.  A word that stands near an entity again and again and
hardly ever elsewhere reveals it even where the value itself is cut out.  How much it
reveals is measured over the whole corpus: the pointwise mutual information of word and entity,
as a share of all the information that names the entity.  Words above a disclosure
threshold become spans of their own wherever they stand, to be generalised like the values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import BROADCAST_ROWS, broadcast_if_small, materialise
from lapsewatch.llm.workers import ship_package

KINDS = ("email", "ip", "card", "phone", "term")
#: Characters before and after a value in which terms are related to it.
CONTEXT_CHARS = 80
#: Documents that must show a term near an entity, and the share of the entity's information it may reveal.
LEAST_SEEN = 3
DISCLOSURE = 0.8

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"(?<![^\W_])[^\W_]+")

SPAN = "array<struct<start: int, end: int, kind: int>>"
NEAR = "array<struct<entity: bigint, term: string, start: int, end: int>>"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  Only an @ can hold one, so long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_values(text: str) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and kind of all values, by start and then kind."""
    found = [(a, b, 0) for a, b in emails(text)] if "@" in text else []
    if "." in text:
        small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(map(small, m.groups()))]
    found += [(*m.span(), 2) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


def near_terms(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, str, int, int]]:
    """Terms around each value, outside of all values: (entity, term, start, end)."""
    found = []
    for start, end, kind in spans:
        value = text[start:end].lower() if kind < 2 else _digits(text[start:end])
        entity = xxhash.xxh64_intdigest(f"{kind}:{value}") - (1 << 63)
        for low, high in ((max(0, start - CONTEXT_CHARS), start), (end, min(len(text), end + CONTEXT_CHARS))):
            for m in TERM.finditer(text, low, high):
                whole = m.end() < high or high == len(text) or not text[high].isalnum()
                if whole and not any(a < m.end() and m.start() < b for a, b, _ in spans):
                    found.append((entity, m[0].lower(), *m.span()))
    return found


def term_places(text: str, wanted: set[str] | None) -> list[tuple[str, int, int]]:
    """Every place of the ``wanted`` terms (all terms if None) outside of values: (term, start, end)."""
    found = [(term, *m.span()) for m in TERM.finditer(text) if (term := m[0].lower()) and (wanted is None or term in wanted)]
    if found:
        covered = bytearray(len(text))
        for start, end, _ in find_values(text):
            covered[start:end] = b"\1" * (end - start)
        found = [place for place in found if not any(covered[place[1] : place[2]])]
    return found


def find_personal_data(
    docs: DataFrame, disclosure: float = DISCLOSURE, least_seen: int = LEAST_SEEN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``text_hash`` and ``spans`` (``start``, ``end``, ``kind``), sorted by start and kind.

    Offsets count code points, ends are exclusive, kinds index ``KINDS``.  A null text is
    empty and has no spans.  Repeated rows count as documents of their own in the
    statistics and get equal spans; further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
        near_type = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans, near = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                found = find_values(text)
                spans.append([dict(zip(("start", "end", "kind"), s)) for s in found])
                near.append([dict(zip(("entity", "term", "start", "end"), t)) for t in near_terms(text, found)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(spans, span_type), pa.array(near, near_type)], ["id", "text_hash", "spans", "near"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = materialise(rows.mapInArrow(scan, f"id {kind}, text_hash bigint, spans {SPAN}, near {NEAR}"), "personal-data")
    telling = materialise(telling_terms(found, docs, disclosure, least_seen, text_col), "telling-terms")
    terms = telling.select("term").distinct()
    few = terms.count() <= BROADCAST_ROWS
    wanted = docs.sparkSession.sparkContext.broadcast({row.term for row in terms.toLocalIterator()} if few else None)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [(k, *place) for k, text in enumerate(batch.column(2)) for place in term_places(text.as_py() or "", wanted.value)]
            if hits:
                row, term, start, end = zip(*hits)
                ids = [column.take(pa.array(row)) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(term), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["id", "text_hash", "term", "start", "end"])

    standing = rows.mapInArrow(places, f"id {kind}, text_hash bigint, term string, start int, end int")
    added = (
        (standing if few else standing.join(terms, "term"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end", F.lit(KINDS.index("term")).alias("kind"))).alias("added"))
        .withColumnsRenamed({"id": "i", "text_hash": "h"})
    )
    key = lambda s: F.struct(s["start"], s["kind"], s["end"])
    both = F.concat("spans", F.coalesce("added", F.expr(f"cast(array() as {SPAN})")))
    ordered = F.transform(F.array_sort(F.transform(both, key)), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h"))
    return found.join(added, same, "left").select(F.col("id").alias(id_col), "text_hash", ordered.alias("spans"))


def telling_terms(found: DataFrame, docs: DataFrame, disclosure: float, least_seen: int, text_col: str) -> DataFrame:
    """Pairs (``entity``, ``term``) whose mutual information is at least the given share of the entity's own."""
    total = found.count()
    # A document counts once for each entity and pair in it.
    once = materialise(found.select(F.explode(F.array_distinct(F.transform("near", lambda t: F.struct(t["entity"], t["term"])))).alias("pair")), "near-pairs")
    pairs = once.groupBy("pair.entity", "pair.term").agg(F.count("*").alias("together")).where(F.col("together") >= least_seen)
    pairs = materialise(pairs, "candidate-pairs")
    entities = (
        found.select(F.explode(F.array_distinct("near.entity")).alias("e")).groupBy("e").agg(F.count("*").alias("entity_docs"))
    )
    wanted = broadcast_if_small(pairs.select(F.col("term").alias("t")).distinct())
    words = F.array_distinct(F.split(F.lower(text_col), "[^\\p{L}\\p{N}]+"))
    seen = docs.select(F.explode(words).alias("word")).join(wanted, F.col("word") == F.col("t")).groupBy("t").agg(F.count("*").alias("term_docs"))
    information = F.log2(F.lit(total) / F.col("entity_docs"))
    shared = F.log2(F.col("together") * total / (F.col("entity_docs") * F.greatest("together", F.coalesce("term_docs", F.lit(0)))))
    return (
        pairs.join(entities, F.col("entity") == F.col("e"))
        .join(seen, F.col("term") == F.col("t"), "left")
        .where((information > 0) & (shared >= disclosure * information))
        .select("entity", "term")
    )


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` generalised to its kind, such as ``[email]``; overlapping spans give one."""
    ship_package(docs.sparkSession)

    def cut(text: str, spans: list[dict]) -> str:
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{KINDS[span['kind']]}]"]
            at = max(at, span["end"])
        return "".join(parts) + text[at:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut(t, s) if t and s else t for t, s in zip(batch[text_col].to_pylist(), batch["__spans"].to_pylist())]
            place = batch.schema.get_field_index(text_col)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).drop_columns(["__spans"])

    spans = found.select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans")).where(F.size("__spans") > 0)
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash"))
    joined = docs.join(spans.dropDuplicates(["__id", "__hash"]), same, "left").drop("__id", "__hash")
    return joined.mapInArrow(replace, docs.schema)
