"""Token ids of whole texts, with the ids of recurring words remembered per worker process."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

END_OF_DOCUMENT = 2
# A lower-case Latin-1 word, then ASCII marks other than an apostrophe; either may be missing.
WORD_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, on one thread: Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def printable_bytes() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    Bytes that print as Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class SpacedTextEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space.

    Such a tokenizer never joins what a space separates, so a text's ids are those of its
    space-separated words, one after another. The ids of up to ``capacity`` words are kept
    (as little-endian unsigned 32-bit integers); other words are encoded each time. Plain
    words go straight to the tokenizer's model, all others through the whole tokenizer.
    """

    def __init__(self, path: str, capacity: int = 150_000):
        self._tokenizer = load_tokenizer(path)
        self._model = self._tokenizer.model
        self._letters = printable_bytes()
        self._capacity = capacity
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; a null text counts as an empty one."""
        return [self._encode(t or "") for t in texts]

    def _encode(self, text: str) -> bytes:
        # Lower case first, so that more words recur; where that could change an id, it stays.
        if "<|" not in text and (text.isascii() or len(text.encode("latin-1", "ignore")) == len(text)):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self._known.get, words))
        if None in ids:
            ids = [self._word(w) if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)

    def _word(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            parts = WORD_AND_MARKS.fullmatch(word)
            if parts is None or "<|" in word:
                found = self._tokenizer.encode(word, add_special_tokens=False).ids
                ids = np.array(found, "<u4").tobytes()
            elif parts[1] and parts[2]:
                ids = self._word(parts[1]) + self._word(parts[2])
            else:
                shown = word if word.isascii() else (
                    word.encode().decode("latin-1").translate(self._letters))
                ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(shown)])
            if len(self._known) < self._capacity:
                self._known[word] = ids
        return ids


@lru_cache(maxsize=2)
def spaced_text_encoder(path: str) -> SpacedTextEncoder:
    """One encoder per worker process and tokenizer file."""
    return SpacedTextEncoder(path)
