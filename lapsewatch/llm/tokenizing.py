"""Token ids of texts, word by word, with a bounded cache in each Python worker.

A tokenizer that drops white space and never joins characters across it gives
the same ids for a text as for its words one after another.  Natural text repeats
its words, so most of them are answered by a dictionary lookup.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

#: Words that a worker remembers before it starts anew, and the longest of them in bytes.
CACHED_WORDS = 400_000
LONGEST_CACHED = 64

PROBES = ["a b", "don't stop", " x\n\ny\t9 ", "1 2  3", "! ?", "É é ́", "</w> <|a|> b"]
PLAIN_PROBES = ["the", "The", "Éauouon.", "zupfßen!!", "x***", "ciónœuvre", "[Ÿ", "straße,", "ABC_"]


def read_tokenizer(path: str) -> str:
    """The JSON text of a ``tokenizers`` file; a few MB, so it may be broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """Path of the lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: A run of Latin letters whose lower case and composed form are the same everywhere, and
#: punctuation that a word tokenizer splits from it; an apostrophe may belong to the word.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įıĲ-ſ]+)([!-&(-/:-@[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else the next free one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """Word (bytes) to its ids, as unsigned 32-bit integers in a row.

    A plain word skips the library's normalizer and splitter, which cost more than its
    merges, and its forms with different punctuation share one entry.
    """

    def __init__(self, tokenizer, plain: bool = False):
        super().__init__()
        self.tokenizer, self.plain = tokenizer, plain
        self.letters = byte_letters()

    def encoded(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def merged(self, word: str) -> bytes:
        """Ids of a lower-case plain word, straight from the merges."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        found = PLAIN_WORD.fullmatch(word.decode("utf-8", "replace")) if self.plain and len(word) <= LONGEST_CACHED else None
        if found is None:
            ids = self.encoded(word)
        elif found[2]:
            ids = self[found[1].lower().encode()] + self[found[2].encode()]
        elif (lower := found[1].lower()) != found[1]:
            ids = self[lower.encode()]
        else:
            ids = self.merged(lower)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordLengths(WordIds):
    """Word (bytes) to its number of ids."""

    def encoded(self, text: bytes) -> int:
        return len(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False))

    def merged(self, word: str) -> int:
        return len(super().merged(word)) // 4


class TextCoder:
    """Encodes whole texts with one tokenizer."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        plain = self._has_plain_words(tokenizer, spec)
        self.ids, self.lengths = WordIds(tokenizer, plain), WordLengths(tokenizer, plain)
        self.by_word = all(
            self.ids.encoded(text.encode()) == b"".join(map(self.ids.encoded, text.encode().split())) for text in PROBES
        )

    @staticmethod
    def _has_plain_words(tokenizer, spec: str) -> bool:
        """Whether the file lower-cases, splits letters from punctuation and spells bytes as letters."""
        steps = json.loads(spec).get("pre_tokenizer") or {}
        patterns = [str(s.get("pattern", {}).get("Regex")) for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        if not any(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in pattern for pattern in patterns):
            return False
        quick, full = WordIds(tokenizer, True), WordIds(tokenizer)
        return all(quick[word.encode()] == full[word.encode()] for word in PLAIN_PROBES)

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as unsigned 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, text.split())) if self.by_word else self.ids.encoded(text)

    def count(self, text: bytes) -> int:
        """Number of ids of ``text``."""
        return sum(map(self.lengths.__getitem__, text.split())) if self.by_word else self.lengths.encoded(text)


@lru_cache(maxsize=2)
def text_coder(spec: str) -> TextCoder:
    """One coder per worker process and tokenizer, so its caches outlive a task."""
    return TextCoder(spec)
