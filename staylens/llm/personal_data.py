"""Personal data in text: fixed patterns, and a learned tagger for other ways of writing it.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.
A character-level BiLSTM-CRF, trained on made-up labelled lines, adds spans that the patterns
miss, such as phone numbers without a country code. Every such span holds a digit or an at sign,
so the tagger reads windows around those characters wherever they stand in a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices
from staylens.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind's place in KINDS, start, end (exclusive), in code points

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # never tries a number twice
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
CUE = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: int, found: str) -> bool:
    """Whether the numbers of an IP address, card or phone number can be real."""
    digits = NOT_DIGIT.sub("", found)
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in found.split("."))
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost matches of each kind, then those that are valid."""
    spans, end, since, at = [], 0, 0, text.find("@")
    while at >= 0:  # the characters since the last at sign, then the domain: linear in the text
        start = since + len(text[since:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            spans.append((0, start, end))
        since = max(at + 1, end)
        at = text.find("@", since)
    if DIGIT.search(text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return spans


WIDTH, STEP, REACH = 96, 48, 32
MARKS = " \n@.-+()_%/:=,"
CLASSES = len(MARKS) + 5


def classes(text: str) -> list[int]:
    """One class per character: single marks, digits, letters by case, accented letters, others."""
    return [MARKS.index(c) if c in MARKS else len(MARKS) + (
        0 if "0" <= c <= "9" else 1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z"
        else 3 if c.isalpha() else 4) for c in text]


def training_lines(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Made-up lines of ``WIDTH`` characters with personal data and look-alikes, and their tags.

    Tag 0 is other text; a kind's first character has tag 2 * kind + 1, the rest one more.
    """
    rng = np.random.default_rng(seed)

    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(letters), rng.integers(low, high + 1)))

    def digits(n: int) -> str:
        return some("0123456789", n, n)

    def word() -> str:
        text = some("aeionrstlhdué", 1, 9)
        return (text.capitalize() if rng.random() < 0.15 else text) + str(rng.choice(
            ["", "", "", "", ",", ".", ".\n"]))

    def email() -> str:
        name = some("abcdefghilmnoprst", 3, 9) + str(rng.choice(["", ".", "_", "-"]))
        return f"{name}{some('0123456789', 0, 3)}a@{some('abcdehilmnoprst1', 3, 8)}.{rng.choice(['com', 'org', 'example.com'])}"

    def ip() -> str:
        return ".".join(str(rng.integers(1, 256)) for _ in range(4))

    def card() -> str:
        gap = str(rng.choice(["", "", " ", "-"]))
        return gap.join(["4" + digits(3), digits(4), digits(4), digits(4)])

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        forms = [f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}"]
        return str(rng.choice(forms))

    def other() -> str:
        forms = [f"{digits(1)}.{digits(1)}", digits(4), f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                 f"{digits(2)}:{digits(2)}", "AK" + some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 14, 18),
                 "key=" + some("0123456789abcdef", 12, 24), f"{digits(2)}%", f"{digits(1)},{digits(3)}",
                 f"v{digits(1)}.{digits(1)}.{digits(1)}", f"@{some('abcde', 3, 8)}", digits(7)]
        return str(rng.choice(forms))

    makers, lines, tags = (email, ip, card, phone), [], []
    for _ in range(count):
        text, line = "", []
        while len(text) < WIDTH + 40:
            pick = rng.random()
            kind = int(rng.integers(4)) if pick < 0.12 else None
            part = makers[kind]() if kind is not None else other() if pick < 0.2 else word()
            text += part + " "
            line += ([0] * len(part) if kind is None
                     else [2 * kind + 1] + [2 * kind + 2] * (len(part) - 1)) + [0]
        cut = int(rng.integers(0, 40))
        lines.append(classes(text[cut:cut + WIDTH]))
        tags.append(line[cut:cut + WIDTH])
    return np.array(lines), np.array(tags)


@lru_cache(maxsize=1)
def trained_tagger(lines: int = 4000) -> Tagger:
    """The tagger, trained once in a process."""
    tagger = Tagger(CLASSES, 2 * len(KINDS) + 1)
    tagger.fit(*training_lines(lines))
    return tagger


def _windows(text: str) -> list[tuple[int, int, bool, bool]]:
    """Overlapping windows over every digit and at sign: start, end, and which ends cut text."""
    regions: list[list[int]] = []
    for cue in CUE.finditer(text):
        at = cue.start()
        if regions and at - REACH <= regions[-1][1]:
            regions[-1][1] = at + REACH
        else:
            regions.append([max(0, at - REACH), at + REACH])
    out = []
    for start, end in regions:
        end = min(end, len(text))
        for at in range(start, max(start + 1, end - STEP), STEP):
            out.append((at, min(at + WIDTH, end), at > start, at + WIDTH < end))
    return out


def tagged_spans(tagger: Tagger, texts: list[str], least: float = 0.9) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    A span cut by its window's end is left to the neighbouring window, which holds it whole. Of
    overlapping spans from all windows of a text, the most certain stays.
    """
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    windows = [(i, w) for i, text in enumerate(texts) for w in _windows(text)]
    for at in range(0, len(windows), 512):
        part = windows[at:at + 512]
        x = np.full((len(part), WIDTH), MARKS.index("\n"))
        for row, (i, (start, end, _, _)) in enumerate(part):
            x[row, :end - start] = classes(texts[i][start:end])
        scores = tagger.scores(x)
        tags, sure = tagger.decode(scores), tagger.certainty(scores)[0]
        for row in np.flatnonzero(tags.any(1)):
            i, (start, end, cut_left, cut_right) = part[row]
            line = tags[row, :end - start]
            for first in np.flatnonzero(line % 2 == 1):
                kind = int(line[first]) // 2
                last = first + 1
                while last < len(line) and line[last] == 2 * kind + 2:
                    last += 1
                if cut_left and first == 0 or cut_right and last == len(line):
                    continue
                chance = float(sure[np.arange(first, last), row, line[first:last]].min())
                piece = texts[i][start + first:start + last]
                if chance >= least and is_valid(kind, piece) and (kind or "@" in piece):
                    found[i].append((-chance, (kind, int(start + first), int(start + last))))
    return [_without_overlaps([s for _, s in sorted(spans)]) for spans in found]


def _without_overlaps(spans: list[Span], taken: list[Span] = ()) -> list[Span]:
    """The spans, in their order, that overlap neither ``taken`` nor an earlier one."""
    used = sorted((start, end) for _, start, end in taken)
    kept = []
    for span in spans:
        at = np.searchsorted([u[0] for u in used], span[1], "right") if used else 0
        if (at == 0 or used[at - 1][1] <= span[1]) and (at == len(used) or used[at][0] >= span[2]):
            kept.append(span)
            used.insert(at, (span[1], span[2]))
    return kept


def find_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans of the patterns, and those with the tagger's further ones."""
    base = [pattern_spans(t) for t in texts]
    return [(own, sorted(own + _without_overlaps(more, own)))
            for own, more in zip(base, tagged_spans(tagger, texts))]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pattern_spans`` and ``spans`` (these and the tagger's) of every whole text.

    Spans hold ``kind``, ``start`` and ``end`` (exclusive) in code points, ordered by kind (email,
    ip, card, phone), then start. Null and empty texts have none; repeated rows are read each; an
    empty table gives no rows; columns other than ``doc_id`` and ``text`` are left out.
    """
    tagger = trained_tagger()
    span_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                    ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text"):
            found = find_spans(tagger, [t or "" for t in batch.column("text").to_pylist()])
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in pair[i]]
                                 for pair in found], span_list) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "pattern_spans", "spans"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, pattern_spans {SPANS}, spans {SPANS}")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > at:
            parts += [text[at:max(at, start)], f"<{KINDS[kind].upper()}>"]
            at = end
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with personal data in ``text`` masked; null stays null."""
    tagger = trained_tagger()

    @F.pandas_udf("string")
    def masked(texts):
        found = find_spans(tagger, [t or "" for t in texts])
        return texts.copy().__class__([t if t is None else mask(t, spans)
                                       for t, (_, spans) in zip(texts, found)], dtype=object)

    return docs.withColumn("text", masked("text"))
