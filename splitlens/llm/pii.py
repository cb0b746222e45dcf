"""Personal data in texts: exact patterns and a skip-chain random field.

Four patterns find e-mail addresses, IP addresses, card and phone numbers.
The words that hold a digit or an ``@`` are the nodes of a conditional random
field with two labels, personal or not. Neighbouring nodes are linked, and so
are distant ones that repeat each other: the same digits, or the same name
before the ``@``. Loopy message passing carries a label along the links. The
patterns' own spans are held at personal and always stay. So is every word that
repeats one of them, however often it comes: a number that a pattern finds once
is also found wherever it is written in another way, be it in several words. A
phone number may lose or change its prefix: seven last digits in common are
enough, as chance brings them together once in ten million.

Other repeats are linked one to the next, so links grow with the words, not
with their square.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.labelled import LONGEST_EXAMPLE
from splitlens.llm.quality import sigmoid
from splitlens.llm.rows import per_text

KINDS = ("email", "ip", "card", "phone")

LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL = re.compile(f"{LOCAL}+@{DOMAIN}")
EMAIL_AT_START = re.compile(f"(?<!{LOCAL}){LOCAL}+@{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[0-9+][ ().0-9+-]{6,}")  # every match of the last three lies in one of these
DIGITS = re.compile("[^0-9]+")
MARKED = re.compile(r"[0-9@]\S*")
RUN = re.compile(r"[0-9](?:[\s().+/\u2010-\u2013-]{0,3}[0-9])*")  # digit groups that may be one number
GROUP = re.compile(r"\(0\)|[0-9]+")  # (0) is dialled or not, so it is no part of a number
LEAST_DIGITS = 7  # that tell a number from others
SHAPE = str.maketrans({c: "9" for c in "0123456789"})

FIT_DOCUMENTS = 2_000
PERSONAL_FROM = 0.9
LINKS = (0.0, 5.0)  # log odds that linked nodes agree: neighbours, repeats
NEAR = 24  # characters between neighbouring nodes
MESSAGE_ROUNDS = 12


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches. A match can only start where its run of name
    characters starts or right after the match before it, so looking there
    alone keeps the search linear in long runs."""
    found, at = [], 0
    while text.find("@", at) >= 0:
        match = (at and EMAIL.match(text, at)) or EMAIL_AT_START.search(text, at)
        if not match:
            break
        found.append(match.span())
        at = match.end()
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all that the four patterns accept."""
    out = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    for area in NUMBERS.finditer(text):
        part, at = area.group(), area.start()
        for match in IP.finditer(part):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match.group().split(".")):
                out.append((1, at + match.start(), at + match.end()))
        for match in CARD.finditer(part):
            digits = DIGITS.sub("", match.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, at + match.start(), at + match.end()))
        if "+" in part:
            for match in PHONE.finditer(part):
                if 8 <= len(DIGITS.sub("", match.group())) <= 15:
                    out.append((3, at + match.start(), at + match.end()))
    return sorted(out)


def joined_digits(text: str) -> str:
    return DIGITS.sub("", text.replace("(0)", ""))


def repeated_numbers(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of digit groups outside the spans in ``found``
    that together repeat the number in one of them."""
    known = {}
    for kind, a, b in found:
        digits = joined_digits(text[a:b])
        for n in range(LEAST_DIGITS if KINDS[kind] == "phone" else max(len(digits), LEAST_DIGITS), len(digits) + 1):
            known.setdefault(digits[-n:], kind)
    lengths = sorted({len(x) for x in known}, reverse=True)
    out, at = [], 0
    for a, b in [*sorted((a, b) for _, a, b in found), (len(text), len(text))] if known else []:
        for run in RUN.finditer(text, at, max(a, at)):
            groups = [g.span() for g in GROUP.finditer(text, *run.span()) if text[g.start()] != "("]
            digits = "".join(text[x:y] for x, y in groups)
            ends = np.cumsum([y - x for x, y in groups]).tolist()
            free = 0  # digits before this one belong to the repeat before
            for i, end in enumerate(ends):
                n = next((n for n in lengths if n <= end - free and digits[end - n:end] in known), 0)
                if n:
                    start = groups[bisect_right(ends, end - n)][0]
                    while start > at and text[start - 1] in "+(":
                        start -= 1
                    out.append((start, groups[i][1], known[digits[end - n:end]]))
                    free = end
        at = max(at, b)
    return out


@dataclass
class Nodes:
    """Words of one text with a digit or ``@``, and numbers that repeat a
    pattern's find in place of their words: their spans, shapes, the kind of
    the pattern span that covers them (-1: none), the kind of the one that they
    repeat without matching themselves (-1: none) and two sets of links."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    again: list[int] = field(default_factory=list)
    near: list[tuple[int, int]] = field(default_factory=list)
    same: list[tuple[int, int]] = field(default_factory=list)


def find_nodes(text: str, found: list[tuple[int, int, int]]) -> Nodes:
    nodes, places, end = Nodes(), defaultdict(list), 0
    by_start, open_at = sorted((a, b, k) for k, a, b in found), 0
    repeats, next_repeat, repeated_to = repeated_numbers(text, found), 0, 0
    for match in MARKED.finditer(text):
        first = 1 + max(text.rfind(c, end, match.start()) for c in " \n\t\r\v\f")
        a, b = max(first, end), match.end()
        end = b
        while a < b and not text[a].isalnum() and text[a] not in "+(":
            a += 1
        while b > a and not text[b - 1].isalnum():
            b -= 1
        while open_at < len(by_start) and by_start[open_at][1] <= a:
            open_at += 1
        kind = next((k for x, y, k in by_start[open_at:open_at + 4] if x < b and y > a), -1)
        parts = []
        while next_repeat < len(repeats) and repeats[next_repeat][0] < b:
            x, repeated_to, again = repeats[next_repeat]
            parts.append((x, repeated_to, -1, again))
            next_repeat += 1
        if kind >= 0 or repeated_to <= a:
            parts.insert(0, (a, b, kind, -1))
        for a, b, kind, again in parts:
            word, i = text[a:b], len(nodes.spans)
            if i and a - nodes.spans[i - 1][1] <= NEAR:
                nodes.near.append((i - 1, i))
            nodes.spans.append((a, b))
            nodes.shapes.append(re.sub(r"[^\W\d_]+", "a", word.translate(SHAPE))[:40])
            nodes.kinds.append(kind)
            nodes.again.append(again)
            digits = DIGITS.sub("", word)
            if len(digits) >= LEAST_DIGITS and again < 0:
                places[digits, kind >= 0].append(i)
            if "@" in word:
                places[word.partition("@")[0].lower()].append(i)
    for same in places.values():
        matched = [i for i in same if nodes.kinds[i] >= 0]
        if matched:
            for i in same:
                if nodes.kinds[i] < 0:
                    nodes.again[i] = nodes.kinds[matched[0]]
        nodes.same += pairwise(matched or same)
    return nodes


@dataclass
class Field:
    """Weights of the random field, in log odds of the label personal."""

    shape: dict[str, float]
    other: float
    near: float
    same: float
    kind: dict[str, int]

    def personal(self, nodes: Nodes) -> np.ndarray:
        """Probability of each node after message passing."""
        own = np.array([np.inf if max(k, again) >= 0 else self.shape.get(s, self.other)
                        for s, k, again in zip(nodes.shapes, nodes.kinds, nodes.again)])
        links = np.array(nodes.near + nodes.same, np.int64).reshape(-1, 2)
        pull = np.tanh(np.repeat([self.near, self.same], [len(nodes.near), len(nodes.same)]) / 2)
        source, target, pull = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]]), np.tile(pull, 2)
        back = np.roll(np.arange(len(source)), len(links))
        message = np.zeros(len(source))
        for _ in range(MESSAGE_ROUNDS if len(links) else 0):
            total = own + np.bincount(target, message, len(own))
            message = 0.5 * message + np.arctanh(pull * np.tanh((total[source] - message[back]) / 2) * 0.999999)
        return sigmoid(own + np.bincount(target, message, len(own)))


def fit_field(texts: Sequence[str | None], steps: int = 200) -> Field:
    """Fit to the labels that the patterns give, by pseudo-likelihood: every
    node is explained by its shape and its linked nodes' labels.

    A word that repeats a pattern's find without matching itself is no example
    of either label, so it counts as unknown. Without examples the links keep
    ``LINKS``.
    """
    counts, kinds, rows = Counter(), defaultdict(Counter), []
    for text in texts:
        nodes = find_nodes(text or "", pattern_spans(text or ""))
        label = np.array(nodes.kinds) >= 0
        pulls, sure = np.zeros((len(label), 2)), np.array(nodes.again) < 0
        for column, links in enumerate((nodes.near, nodes.same)):
            for i, j in links:
                pulls[i, column] += sure[j] * (1 if label[j] else -1)
                pulls[j, column] += sure[i] * (1 if label[i] else -1)
        for shape, kind, pull, known in zip(nodes.shapes, nodes.kinds, pulls, sure):
            counts[shape] += known
            kinds[shape][kind] += kind >= 0
            if known:
                rows.append((shape, kind >= 0, *pull))
    known = {s: i + 1 for i, (s, n) in enumerate(sorted(counts.items())) if n >= 5}
    shape = np.array([known.get(r[0], 0) for r in rows], np.int64)
    label, pulls = np.array([r[1] for r in rows], float), np.array([r[2:] for r in rows], float).reshape(-1, 2)
    own, link = np.full(max(known.values(), default=0) + 1, -2.0), np.array(LINKS)
    size = np.bincount(shape, minlength=len(own)) + 1.0
    for _ in range(steps if rows else 0):
        d = sigmoid(own[shape] + pulls @ link) - label
        own -= 2 * (np.bincount(shape, d, len(own)) + 0.05 * (own + 2)) / size
        link = np.clip(link - 0.5 * (d @ pulls + 0.05 * (link - LINKS)) / (np.abs(pulls).sum(axis=0) + 1), 0, 8)
    return Field({s: float(own[i]) for s, i in known.items()}, float(min(own[0], -1.0)), *map(float, link),
                 {s: max(k, key=lambda x: (k[x], -x)) for s, k in kinds.items() if sum(k.values())})


def personal_spans(text: str, model: Field) -> list[tuple[int, int, int, bool]]:
    """``(kind, start, end, by pattern)``, by kind and start."""
    found = pattern_spans(text)
    out = [(*x, True) for x in found]
    nodes = find_nodes(text, found)
    chance = model.personal(nodes)
    kind_of = dict(enumerate(map(max, nodes.kinds, nodes.again)))
    for i, j in [*nodes.same, *reversed([(j, i) for i, j in nodes.same])]:
        kind_of[j] = kind_of[i] if kind_of[j] < 0 else kind_of[j]
    for i in np.flatnonzero(chance >= PERSONAL_FROM):
        a, b = nodes.spans[i]
        kind = kind_of[i] if kind_of[i] >= 0 else model.kind.get(nodes.shapes[i], -1)
        if nodes.kinds[i] < 0 and kind >= 0 and a < b:
            out.append((kind, a, b, False))
    return sorted(out)


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the
    first one's."""
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda x: (x[1], -x[2])):
        if a >= at:
            out += [text[at:a], f"<{KINDS[kind]}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, carry: Sequence[str] = ("doc_id",), doc_id: str = "doc_id", text: str = "text",
                       fit_documents: int = FIT_DOCUMENTS, mask: bool = False) -> DataFrame:
    """``row`` (the ``carry`` columns) and ``spans`` for every row, and with
    ``mask`` the text with the spans replaced, as ``masked``.

    A span has ``kind``, ``start`` and ``end`` in characters (end exclusive)
    and ``by_pattern``. The field is fitted on at most ``fit_documents``
    documents of up to 32,768 bytes and used on all. Null and empty texts have no spans (a null text stays null when
    masked), repeated rows equal ones, and an empty table gives no rows.
    """
    known = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    ids = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(fit_documents)
    # At most fit_documents ids are sent to every task.
    sample = known.where(F.octet_length("text") <= LONGEST_EXAMPLE).join(F.broadcast(ids), "id", "left_semi")
    model = fit_field([r[0] for r in sample.select("text").limit(fit_documents).collect()])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def measure(column: pa.Array) -> list:
        texts = column.to_pylist()
        found = [personal_spans(t, shared.value) if t else [] for t in texts]
        out = [pa.array([[dict(zip(("kind", "start", "end", "by_pattern"), (KINDS[k], a, b, p))) for k, a, b, p in spans]
                         for spans in found], pa.list_(span))]
        return out + [pa.array([masked(t, s) if s else t for t, s in zip(texts, found)], pa.string())] * mask

    results = "spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>" + ", masked string" * mask
    return per_text(docs, text, carry, results, lambda: measure)
