"""SentencePiece ids of texts and texts of ids, for vocabularies that merge pairs.

A word starts as single characters.  An agenda holds the neighbours that form a known
piece together, best score first and leftmost first among equals; each turn joins the
pair at its head and proposes the two pairs that the new symbol forms.  Characters
without a piece become their UTF-8 bytes.

No piece reaches across a pair of characters that no piece contains, so texts are cut
there and each cut is merged once per worker.  Every newly merged word is compared
with the sentencepiece library, all words of a slice of an Arrow batch in one call.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.workers import ship_package

#: How vocabularies write a space.
SPACE = "▁"
#: Words that a worker remembers before it starts anew, and the longest of them.
CACHED_WORDS, LONGEST_CACHED = 400_000, 64
#: Texts that are encoded, or decoded, before their results leave the worker.
SLICE_ROWS = 256

WORDS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
PROBES = ["", " ", "a", " a  b ", "Hello there, world!", "naïve café", "1234.5", "x\n\ty", "漢字かな", "🙂 \x00", "<s> </s>"]


def default_model() -> str:
    """Path of the merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lone_byte(error: UnicodeError) -> tuple[str, int]:
    """Each byte that belongs to no character becomes a replacement character of its own."""
    return "�", error.start + 1


codecs.register_error("lapsewatch-lone-byte", _lone_byte)


class PieceCoder:
    """Encodes and decodes with one vocabulary; remembers the ids of words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.silent = {i for i in range(len(names)) if self.library.is_control(i)}
        unknown = self.library.unk_id()
        self.bytes = {int(names[i][3:5], 16): i for i in range(len(names)) if self.library.is_byte(i)}
        apart = self.silent | {unknown} | set(self.bytes.values())
        self.ids = {name: i for i, name in enumerate(names) if i not in apart}
        self.costs = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        self.pairs = {name[k : k + 2] for name in self.ids for k in range(len(name) - 1)}
        self.spelled = [name.replace(SPACE, " ").encode() for name in names]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spaced = {i for name, i in self.ids.items() if name[0] == SPACE}
        self.spelled[unknown] = " ⁇ ".encode()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.unchecked: list[tuple[str, bytes]] = []
        if len(self.bytes) < 256 or any(map(self.library.is_unused, range(len(names)))):
            raise ValueError("the vocabulary must have all byte pieces and no unused ones")
        for text in PROBES:
            if list(array("I", self.encode(text))) != self.library.encode(text):
                raise ValueError("not a merge-type vocabulary, or one with pieces defined by its user")
        self.check()

    def merge(self, text: str) -> list[str]:
        """Pieces and single characters that ``text`` ends in."""
        costs, symbols, end = self.costs, list(text), len(text)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(costs[two], k, k + 1, two) for k, two in enumerate(map(add, symbols, symbols[1:])) if two in costs]
        heapify(agenda)
        while agenda:
            _, a, b, joined = heappop(agenda)
            # Either symbol may have joined another one since the pair was proposed.
            if not symbols[a] or not symbols[b] or len(symbols[a]) + len(symbols[b]) != len(joined):
                continue
            symbols[a], symbols[b] = joined, ""
            before, after = left[a], right[b]
            right[a] = after
            if before >= 0 and (wider := symbols[before] + joined) in costs:
                heappush(agenda, (costs[wider], before, a, wider))
            if after < end:
                left[after] = a
                if (wider := joined + symbols[after]) in costs:
                    heappush(agenda, (costs[wider], a, after, wider))
        return [symbol for symbol in symbols if symbol]

    def _part(self, text: str) -> bytes:
        """Ids of a stretch that no piece leaves."""
        found = self.parts.get(text)
        if found is None:
            ids = array("I")
            for piece in [text] if len(text) == 1 else self.merge(text):
                known = self.ids.get(piece)
                ids.extend([known] if known is not None else [self.bytes[b] for b in piece.encode()])
            found = ids.tobytes()
            self._remember(self.parts, text, found)
        return found

    def _word(self, word: str) -> bytes:
        """Ids of a word and the spaces before it, of which ``word`` lacks the first."""
        text = SPACE + word
        cuts = [0, *(k for k in range(1, len(text)) if text[k - 1 : k + 1] not in self.pairs), len(text)]
        found = b"".join(self._part(text[a:b]) for a, b in zip(cuts, cuts[1:]))
        self.unchecked.append((word, found))
        self._remember(self.words, word, found)
        return found

    @staticmethod
    def _remember(table: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) <= LONGEST_CACHED:
            if len(table) >= CACHED_WORDS:
                table.clear()
            table[text] = ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as unsigned 32-bit integers."""
        text = self.library.normalize(text)
        if not text:
            return b""
        # The library writes a space before every text, so each word starts with one.
        words = [w[1:] for w in WORDS.findall(text)] if SPACE * 2 in text else text[1:].split(SPACE)
        known = self.words
        return b"".join([known[w] if w in known else self._word(w) for w in words])

    def check(self) -> None:
        """Compare the words merged since the last call with the library."""
        fresh, self.unchecked = self.unchecked, []
        for (word, ids), expected in zip(fresh, self.library.encode([word for word, _ in fresh], num_threads=1)):
            if word and array("I", expected).tobytes() != ids:
                raise ValueError(f"the library encodes {word[:80]!r} otherwise")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding put first."""
        if not self.silent.isdisjoint(ids):
            # Bytes before and after a begin or end id are not of one character.
            runs = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
            return "".join([self._spell(run, first=k == 0) for k, run in enumerate(runs)])
        return self._spell(ids, first=True)

    def _spell(self, ids: list[int], first: bool) -> str:
        text = b"".join([self.spelled[i] for i in ids])
        skipped = first and bool(ids) and ids[0] in self.spaced
        return text[skipped:].decode("utf-8", "lapsewatch-lone-byte")


@lru_cache(maxsize=2)
def piece_coder(model: bytes) -> PieceCoder:
    """One coder per worker process and vocabulary, so its words outlive a task."""
    return PieceCoder(model)


def _model(path: str | None) -> bytes:
    """The vocabulary's bytes, below a MB or so; fails here if it cannot be used."""
    with open(path or default_model(), "rb") as file:
        model = file.read()
    piece_coder(model)
    return model


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``ids``, the sentencepiece ids of the whole text.

    There are no begin or end ids.  A null or empty text has no ids; null and repeated
    ids of documents keep their rows; further columns are ignored.  A word that the
    library would encode otherwise ends the job.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(_model(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in _slices(batches):
            encoded = [coder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(1)]
            coder.check()
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: the id, the ids and ``text``, which they spell.

    Begin, end and padding ids spell nothing; bytes that form no character become
    replacement characters.  Null ids give the empty text.
    """
    ship_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(_model(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in _slices(batches):
            texts = [coder.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"id {kind}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})
