"""Personal data in texts: fixed patterns plus a learned character tagger.

The patterns find plainly written email addresses, IP addresses, payment cards and
phone numbers. A bidirectional LSTM with a conditional random field learns the same
spans, and rewritten forms of them, in their context; it adds spans that the patterns
miss, such as a phone number without its plus sign or an address with "at" and "dot".
An "at" in brackets before a dotted host is plain enough to need no tagger.

The tagger reads overlapping windows. A span that two windows see differently is taken
from the window where it lies farther from the edges. All four kinds need a digit, an at
sign, a spelled-out dot or the word "at" before a dotted host, so windows without any of
these hold nothing and are not read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import tagger
from rillet.llm.characters import code_points, sampled_rows
from rillet.llm.texts import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 600
SAMPLE_CHARS = 20_000
EXAMPLES = 2400
WINDOW = 96
STRIDE = 48
BATCH_WINDOWS = 512

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start where digits start keep long digit strings linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EVIDENCE = re.compile(r"[0-9@]|\b[Dd][Oo][Tt]\b|\b[Aa][Tt]\b(?=[\])]? ?[\w-]++ ?[\[(]?\.[\])]? ?[\w-])")
SPELLED = re.compile(r"[\w.+-]+ ?[\[(]?(?:@|\bat\b)[\])]? ?[\w-]+(?: ?[\[(]?(?:\.|\bdot\b)[\])]? ?[\w-]+)+",
                     re.IGNORECASE)
BRACKETED = re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:\[at\]|\(at\)) ?[\w-]++"
                       r"(?:(?:\.| ?\[(?:\.|dot)\] ?| ?\((?:\.|dot)\) ?| dot )[\w-]++)+", re.IGNORECASE)

Span = tuple[int, int, int]  # place in KINDS, start, end


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(numbers: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in numbers[-2::-2]]
    return (sum(numbers[-1::-2]) + sum(doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    return 13 <= len(numbers := digits(text)) <= 19 and passes_luhn(numbers)


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def emails(text: str) -> Iterator[Span]:
    """From one at sign to the next, so each letter is looked at once."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield 0, at - local, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """Plainly written data, by kind and start; matches that fail their test are dropped."""
    spans = list(emails(text))
    tests: tuple[tuple[int, re.Pattern, Callable[[str], bool]], ...] = (
        (1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone))
    for kind, pattern, test in tests:
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if test(m[0])]
    return spans


# The tagger's alphabet: letters in lower case, one sign for all digits, punctuation as it
# is, and one sign each for blanks and everything else.
SIGNS = "abcdefghijklmnopqrstuvwxyz0@.+-_()[]/:,'\"=%#&*!?;|"
CHARACTERS = len(SIGNS) + 2
TAGS = 1 + 2 * len(KINDS)


def character_ids(text: str) -> np.ndarray:
    codes = code_points(text)
    table = np.full(128, CHARACTERS - 1, np.uint8)
    for i, c in enumerate(SIGNS):
        table[ord(c)] = table[ord(c.upper())] = i
    table[ord("0"):ord("9") + 1] = SIGNS.index("0")
    table[[9, 10, 13, 32]] = CHARACTERS - 2
    return np.where(codes < 128, table[np.minimum(codes, 127)], CHARACTERS - 1).astype(np.uint8)


def allowed_moves() -> np.ndarray:
    """A span goes on only after its own kind; tag 1 + 2k starts kind k, the next one goes on."""
    allowed = np.ones((TAGS, TAGS), bool)
    for k in range(len(KINDS)):
        allowed[:, 2 + 2 * k] = False
        allowed[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = True
    return allowed


def rewritten(kind: int, text: str, draw: np.random.Generator) -> str:
    """The same kind of data with other letters and digits, at times in another form."""
    def other(c: str) -> str:
        if c.isdigit():
            return str(draw.integers(10))
        return chr(97 + draw.integers(26)) if c.isalpha() and c.isascii() else c

    form = draw.integers(4)
    if kind == 0:
        name, _, host = text.partition("@")
        name = "".join(map(other, name))
        if form > 1:
            return f"{name}@{host}"
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), (" at ", "."), (" [at] ", "."),
                   (" (at) ", "."))[draw.integers(5)]
        name = name[:draw.integers(2, max(3, len(name) + 1))].rstrip(".") or name
        host = "".join(map(other, host)) if draw.integers(2) else host
        return name + at + host.replace(".", dot)
    if kind == 1:
        return ".".join(str(draw.integers(1, 256)) for _ in range(4))
    text = "".join(map(other, text))
    if kind == 2:
        plain = "".join(c for c in text if c.isdigit())
        return plain if form > 2 else " -."[form].join(plain[i:i + 4] for i in range(0, len(plain), 4))
    plain = "".join(c for c in text if c.isdigit())[-10:]
    return (text, f"({plain[:3]}) {plain[3:6]}-{plain[6:]}", f"{plain[:3]}-{plain[3:6]}-{plain[6:]}",
            f"00{draw.integers(1, 99)} {plain[:3]} {plain[3:]}")[form]


def examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of labelled characters around the patterns' spans and around other digits."""
    draw = np.random.default_rng(3)
    places = []
    for text in texts:
        spans = pattern_spans(text)
        places += [(text, s) for s in spans]
        covered = {i for _, a, b in spans for i in range(a, b)}
        places += [(text, (-1, m.start(), m.start())) for m in EVIDENCE.finditer(text)
                   if m.start() not in covered][:3]
    known = [p for p in places if p[1][0] >= 0]
    if not known:
        return np.zeros((0, WINDOW), np.uint8), np.zeros((0, WINDOW), np.uint8)
    others = [p for p in places if p[1][0] < 0] or known
    ids, tags = [], []
    for i in range(EXAMPLES):
        pool = others if i % 4 == 0 else known
        text, (kind, start, end) = pool[draw.integers(len(pool))]
        before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
        data = rewritten(kind, text[start:end], draw) if kind >= 0 else ""
        labels = np.zeros(len(before) + len(data) + len(after), np.uint8)
        for k, a, b in pattern_spans(before + after):
            if b <= len(before) or a >= len(before):
                shift = len(data) * (a >= len(before))
                labels[a + shift:b + shift] = 2 + 2 * k
                labels[a + shift] -= 1
        if data:
            labels[len(before):len(before) + len(data)] = 2 + 2 * kind
            labels[len(before)] -= 1
        first = max(0, len(before) - int(draw.integers(0, max(1, WINDOW - len(data)))))
        window = character_ids(before + data + after)[first:first + WINDOW]
        labels = labels[first:first + WINDOW]
        if labels[0] and labels[0] % 2 == 0:
            labels[0] -= 1  # the window cuts a span, whose rest starts here
        gap = WINDOW - len(window)
        ids.append(np.pad(window, (0, gap), constant_values=CHARACTERS - 2))
        tags.append(np.pad(labels, (0, gap)))
    return np.array(ids), np.array(tags)


class Window(NamedTuple):
    row: int
    start: int
    ids: np.ndarray


def windows(texts: list[str]) -> Iterator[Window]:
    """Overlapping windows of all texts that can hold personal data."""
    for row, text in enumerate(texts):
        at = {m.start() // STRIDE for m in EVIDENCE.finditer(text)}
        wanted = sorted({max(0, k) for a in at for k in (a - 1, a)})
        if wanted:
            ids = character_ids(text)
            for k in wanted:
                yield Window(row, k * STRIDE, ids[k * STRIDE:k * STRIDE + WINDOW])


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span can be what the tagger says; loose forms, but the same tests."""
    if kind == 0:
        return SPELLED.fullmatch(text) is not None
    if kind == 1:
        return IP.fullmatch(text) is not None and is_ip(text)
    if re.fullmatch(r"[+(]?[0-9][0-9 ().-]*[0-9]", text) is None:
        return False
    return is_card(text) if kind == 2 else is_phone(text) and bool(re.search("[ ().-]", text))


def tagged_spans(texts: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """The tagger's spans of every text, reconciled over all windows."""
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    allowed, held = allowed_moves(), []

    def read() -> None:
        ids = np.full((len(held), WINDOW), CHARACTERS - 2, np.uint8)
        for i, w in enumerate(held):
            ids[i, :len(w.ids)] = w.ids
        for w, tags in zip(held, tagger.best_tags(weights, ids, allowed), strict=True):
            begins = np.flatnonzero(tags % 2)
            for a in begins:
                inside = tags[a + 1:] == tags[a] + 1
                b = int(a) + 1 + (len(inside) if inside.all() else int(inside.argmin()))
                room = min(int(a) if w.start else WINDOW, WINDOW - b)
                found[w.row].append((room, (int(tags[a]) // 2, w.start + int(a), w.start + b)))

    for w in windows(texts):
        held.append(w)
        if len(held) == BATCH_WINDOWS:
            read()
            held = []
    if held:
        read()
    return [apart([s for _, s in sorted(f, key=lambda x: (-x[0], x[1]))]) for f in found]


def apart(spans: list[Span], taken: list[Span] = ()) -> list[Span]:
    """Spans in order of preference, without those that overlap an earlier or taken one."""
    covered = {i for _, a, b in taken for i in range(a, b)}
    kept = []
    for kind, a, b in spans:
        if covered.isdisjoint(range(a, b)):
            kept.append((kind, a, b))
            covered.update(range(a, b))
    return kept


def train(docs: DataFrame) -> tagger.Weights | None:
    """Fit on at most SAMPLE_ROWS texts with digits or at signs; None if no data is in them."""
    rows = sampled_rows(docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")),
                        SAMPLE_ROWS, SAMPLE_CHARS)
    ids, tags = examples([r.text for r in rows])
    return tagger.fit(ids, tags, CHARACTERS, allowed_moves()) if len(ids) else None


def found_spans(texts: list[str | None], weights: tagger.Weights | None
                ) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans and those of rewritten forms; nulls have none."""
    whole = [t or "" for t in texts]
    tagged = tagged_spans(whole, weights) if weights else [[]] * len(whole)
    for text, more in zip(whole, tagged, strict=True):
        plain = pattern_spans(text)
        bracketed = [(0, *m.span()) for m in BRACKETED.finditer(text)]
        yield plain, apart(bracketed + [s for s in more if plausible(s[0], text[s[1]:s[2]])], plain)


def spans_of(text: Column, weights: tagger.Weights | None, spark: SparkSession) -> Column:
    """Array of spans (kind, start, end in code points, learned) by kind, then start."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, learned: boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("learned", pa.bool_())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "learned": learned}
                             for (k, a, b), learned in sorted(
                                 [(s, False) for s in plain] + [(s, True) for s in more])]
                            for plain, more in found_spans(batch.to_pylist(), shared.value)], kind)

    return find(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Where spans of two kinds overlap, the one that starts first is masked together with
    what reaches beyond it.
    """
    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, these in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            if these:
                parts, at = [], 0
                for s in sorted(these, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [t[at:s["start"]], f"[{s['kind'].upper()}]"]
                    at = max(at, s["end"])
                t = "".join([*parts, t[at:]])
            out.append(t)
        return pa.array(out, pa.string())

    return mask(text, spans)


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of plain spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", spans_of(F.col("text"), train(docs), spark).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: ~s["learned"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
