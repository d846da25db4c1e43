"""Passages that repeat themselves: maximal periodic runs of words, and texts without them.

A run with period q goes on repeating its first q words. Its last square (q words, twice, not
continued by a third start) shows in an enhanced suffix array: the two suffixes at its halves
share exactly q words, so they lie in one interval of common prefixes of length q, on different
sides of a border. For every border, only the suffixes on its smaller side are looked at, and
each asks whether the suffix q words before or after it lies on the other side (Stoye and
Gusfield, 2002). Squares found this way are rotated to the left as far as the words allow, which
gives the run.

All steps work on arrays that hold many texts at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices
from staylens.llm.words import word_hashes

MOST_CHECKS = 4_000_000


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ... the ranks of the ``2**k`` symbols from each place on.

    Equal ranks mean equal symbols. In the last item all ranks differ: it is the inverse suffix
    array. Each item has one more place, after the end, whose rank is -1.
    """
    n = len(symbols)
    active, key = np.argsort(symbols, kind="stable"), np.sort(symbols)
    rank = np.full(n + 1, -1, np.int32)
    levels, old, width = [], np.zeros(n, np.int64), 1
    while True:
        place = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]][:len(key)]
        new_old = np.r_[True, old[1:] != old[:-1]][:len(old)]
        first = np.maximum.accumulate(np.where(new, place, 0))
        first_old = np.maximum.accumulate(np.where(new_old, place, 0))
        rank = rank.copy()
        rank[active] = old + first - first_old
        levels.append(rank)
        active = active[~(new & np.r_[new[1:], True][:len(new)])]
        if not len(active):
            return levels
        key = (rank[active].astype(np.int64) << 32) + rank[np.minimum(active + width, n)] + 1
        order = np.argsort(key)
        active, key = active[order], key[order]
        old, width = key >> 32, width * 2


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Symbols shared by each suffix and the one before it in ``order``; -1 at both ends."""
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a += step
        b += step
    return np.r_[-1, a - order[:-1], -1]


def _borders(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every border between suffixes that share something, and the ends of both its sides.

    The left side reaches down to ``low``, the right side to before ``high``. All suffixes of both
    sides share as many symbols as those at the border, any two of different sides no more.
    """
    at = np.flatnonzero(shared > 0)
    depth = shared[at]
    least = [shared]
    while 2 << len(least) <= len(shared):
        half = 1 << (len(least) - 1)
        last = least[-1]
        least.append(np.r_[np.minimum(last[:-half], last[half:]), np.full(half, -1, last.dtype)])
    low, high = at - 1, at + 1
    for k in reversed(range(len(least))):
        width = 1 << k
        inside = high + width <= len(shared)
        high += width * (inside & (least[k][np.where(inside, high, 0)] > depth))
        start = low - width + 1
        inside = start >= 0
        low -= width * (inside & (least[k][np.where(inside, start, 0)] >= depth))
    return at, depth, low, high


def find_runs(symbols: np.ndarray, least: int = 12) -> np.ndarray:
    """Start, length and smallest period of every maximal run of at least ``least`` symbols.

    A run is at least two periods long. Rows ascend by start, then period.
    """
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    levels = prefix_ranks(symbols)
    place = levels[-1][:-1].astype(np.int64)
    order = np.empty(len(place), np.int64)
    order[place] = np.arange(len(place))
    at, depth, low, high = _borders(_common_prefixes(levels, order))
    left = at - low <= high - at
    size = np.where(left, at - low, high - at)
    first = np.where(left, low, at)
    other, other_end = np.where(left, at, low), np.where(left, high, at)
    # Borders are taken in turns, each with a bounded number of suffixes (or one border).
    turns = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + MOST_CHECKS, MOST_CHECKS))
    squares = []
    for begin, end in zip(turns[:-1], turns[1:] + 1):
        count = size[begin:end]
        border = np.repeat(np.arange(begin, begin + len(count)), count)
        offset = np.arange(len(border)) - np.repeat(np.cumsum(count) - count, count)
        suffix = order[first[border] + offset]
        for step in (depth[border], -depth[border]):
            partner = suffix + step
            inside = (partner >= 0) & (partner < len(place))
            where = place[np.where(inside, partner, 0)]
            found = inside & (where >= other[border]) & (where < other_end[border])
            squares.append(np.c_[np.minimum(suffix, partner)[found], depth[border][found]])
    start, period = np.concatenate(squares).astype(np.int64).T
    end = start + 2 * period
    for k in reversed(range(len(levels))):
        back = start - (1 << k)
        inside = back >= 0
        same = levels[k][np.where(inside, back, 0)] == levels[k][np.where(inside, back + period, 0)]
        start = np.where(inside & same, back, start)
    runs = np.c_[start, end - start, period][end - start >= least]
    # A run also shows with multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(texts: list[bytes], least: int) -> np.ndarray:
    """Numbers of the texts that hold some ``least // 2`` successive words twice, as runs do."""
    hashes, counts = word_hashes(texts)
    width = max(1, least // 2)
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
    owner, last = owner[:len(grams)], owner[width - 1:]
    grams, owner = grams[owner == last], owner[owner == last]
    order = np.lexsort((grams, owner)) if len(counts) > 1 else np.argsort(grams)
    grams, owner = grams[order], owner[order]
    return np.unique(owner[1:][(grams[1:] == grams[:-1]) & (owner[1:] == owner[:-1])])


def collapse_texts(texts: list[str | None], least: int = 12) -> list[tuple[int, np.ndarray, str]]:
    """For every text its number of words, its runs, and its words without the runs' repeats."""
    plain = [(text or "").encode() for text in texts]
    words = {i: plain[i].split() for i in _repeating(plain, least).tolist()}
    numbers: dict[bytes, int] = {}
    symbols = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in own), np.int64, len(own))
               for own in words.values()]
    # Texts share no symbols, so no prefix reaches into the next text.
    joined = np.concatenate([s + k * len(numbers) for k, s in enumerate(symbols)] or [[]])
    runs = find_runs(joined.astype(np.int64), least)
    ends = np.cumsum([len(s) for s in symbols])
    bounds = np.r_[0, np.searchsorted(runs[:, 0], ends)].astype(int)
    place = {i: k for k, i in enumerate(words)}
    out = []
    for i, text in enumerate(plain):
        if i not in place:
            split = text.split()
            out.append((len(split), runs[:0], b" ".join(split).decode()))
            continue
        own, k = words[i], place[i]
        found = runs[bounds[k]:bounds[k + 1]] - [ends[k] - len(own), 0, 0]
        if len(found):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = b" ".join([own[w] for w in np.flatnonzero(np.cumsum(change[:-1]) == 0)])
        else:
            kept = b" ".join(own)
        out.append((len(own), found, kept.decode()))
    return out


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of every text, and the text with each run's repeats left out.

    Returns ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and ``period`` in
    words, by start, then period) and ``collapsed``: the words that no run repeats, joined by one
    blank. Words are what ASCII white space separates. A run is at least ``least`` words and two
    periods long; no neighbouring word continues it. Null and empty texts have no words and an
    empty ``collapsed``. Repeated rows are kept; an empty table gives no rows; other columns are
    left out. A text is read whole, however long it is.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text", rows=2000, max_bytes=2_000_000):
            found = collapse_texts(batch.column("text").to_pylist(), least)
            flat = np.concatenate([runs for _, runs, _ in found])
            ends = np.cumsum([0] + [len(runs) for _, runs, _ in found])
            fields = [pa.array(np.ascontiguousarray(flat[:, k])) for k in range(3)]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()), runs,
                 pa.array([text for _, _, text in found], pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id long, n_words long, "
                  "runs array<struct<start:long,length:long,period:long>>, collapsed string")
