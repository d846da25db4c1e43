"""Hashes of overlapping word groups (shingles), computed on byte arrays."""

from __future__ import annotations

import zlib

import numpy as np

WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_random = np.random.default_rng(20)
BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_CODES = _random.integers(1, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _blocks(text: bytes) -> list[bytes]:
    """Cut a very long text at spaces, so that memory stays small."""
    out, at = [], 0
    while len(text) - at > BLOCK:
        cut = text.rfind(b" ", at, at + BLOCK)
        cut = at + BLOCK if cut <= at else cut
        out.append(text[at:cut])
        at = cut
    return out + [text[at:]]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    is_word = WORD_BYTE[data]
    edges = np.diff(is_word.view(np.int8), prepend=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    codes = BYTE_CODES[data[is_word]] * PLACE_CODES[place & 4095]
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return mixed(np.add.reduceat(codes, first)), counts


def shingle_hashes(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` successive words, and their number for each text.

    Case and marks between words don't count. A text of fewer words has one shingle made of all
    of them; one without words has one made of its characters. Every text has a shingle.
    """
    lowered = [(t or "").lower().encode() for t in texts]
    if max(map(len, lowered), default=0) > BLOCK:
        parts = [word_hashes([b])[0] for t in lowered for b in _blocks(t)]
        sizes = iter([len(p) for p in parts])
        counts = np.array([sum(next(sizes) for _ in _blocks(t)) for t in lowered])
        words = np.concatenate(parts)
    else:
        words, counts = word_hashes(lowered)
    groups = np.maximum(counts - width + 1, 1)
    out = np.zeros(groups.sum(), np.uint64)
    starts, first = np.cumsum(groups) - groups, np.cumsum(counts) - counts
    if len(words) >= width:
        sums = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            sums += words[i:i + len(sums)] * PLACE_CODES[i]
        place = np.arange(len(words)) - np.repeat(first, counts)
        whole = place <= np.repeat(counts, counts) - width
        target = place + np.repeat(starts, counts)
        out[target[whole]] = sums[whole[:len(sums)]]
    for i in np.flatnonzero(counts < width):
        few = words[first[i]:first[i] + counts[i]]
        out[starts[i]] = ((few * PLACE_CODES[:len(few)]).sum() if len(few)
                          else np.uint64(zlib.crc32(lowered[i]) + 1))
    return mixed(out), groups
