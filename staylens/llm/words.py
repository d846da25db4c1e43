"""Words between ASCII white space, hashed on byte arrays."""

from __future__ import annotations

import re

import numpy as np

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPACE = re.compile(rb"[ \t-\r]")
_random = np.random.default_rng(31)
BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_CODES = _random.integers(1, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK = 1_000_000


def _blocks(text: bytes) -> list[bytes]:
    """Cut a long text at white space, so that memory stays small; no word is cut."""
    out, at = [], 0
    while len(text) - at > BLOCK and (space := _SPACE.search(text, at + BLOCK)):
        out.append(text[at:space.start()])
        at = space.start()
    return out + [text[at:]]


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = ~IS_SPACE[data]
    edges = np.diff(inside.view(np.int8), prepend=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    codes = BYTE_CODES[data[inside]] * PLACE_CODES[place & 4095]
    if lengths.max() > 4096:
        far = place > 4095
        codes[far] *= PLACE_CODES[(place[far] >> 12) & 4095]
    sums = np.add.reduceat(codes, first)
    return sums ^ (sums >> np.uint64(31)), np.diff(np.searchsorted(starts, ends), prepend=0)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    if max(map(len, texts), default=0) <= BLOCK:
        return _hashes(texts) if texts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    found = [[_hashes([block])[0] for block in _blocks(text)] for text in texts]
    return (np.concatenate([part for parts in found for part in parts]),
            np.array([sum(map(len, parts)) for parts in found]))
