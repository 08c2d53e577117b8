"""Find personal data in texts: patterns first, then a conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers. A linear-chain conditional random field over word shapes then adds
what is written in other ways, such as a phone number without a country code.
It is trained from a small table of labelled lines and decoded by Viterbi for
many pieces of text at once.

Only words with a digit or an @ can be personal data here. All others are
outside by definition, so the chain falls apart at them, and only the runs of
such words have to be decoded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from castdesk.operators.inference import ship_package

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a number is tried from its first digit only, so a long one is read once
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")

#: Lines to learn from. [kind:...] marks a span. All names and numbers are made up.
LABELLED_LINES = (
    "call me at [phone:(212) 555-0147] after six",
    "my new number is [phone:212-555-0188] thanks",
    "tel. [phone:555-0123] ext 4",
    "phone [phone:(646) 555-0101]",
    "office [phone:718.555.0119] or home [phone:718.555.0120]",
    "reach us on [phone:020 7946 0018] in London",
    "ruf an unter [phone:030 5550 1234] bitte",
    "appelez le [phone:01 55 50 12 34] demain",
    "llame al [phone:915 550 123] hoy",
    "fax [phone:(305) 555-0166] only",
    "write to [email:jo.doe@mailhost] today",
    "mail [email:sam_lee@office] or [email:kim@intranet] please",
    "contact: [email:ann99@server] now",
    "card [card:4000/1234/5678/9010] expires soon",
    "paid with [card:4000.1234.5678.9010] last week",
    "karte [card:5100_2345_6789_0123] gesperrt",
    "account [phone:+1 (917) 555-0144] [card:4000123456789010] closed",
    "[phone:+1 (415) 555-0132] [card:5100234567890123] was charged",
    "[card:4000123456789010] [phone:+1 (646) 555-0171] on file",
    "ship to [phone:+1 (702) 555-0115] [phone:+1 (702) 555-0116]",
    "seen [ip:10.1.20.30] [phone:+1 (503) 555-0190] twice",
    "host [ip:10.0.0.12:8080] is down",
    "login from [ip:192.168.1.77:22] failed",
    "server [ip:172-16-0-9] rebooted",
    "it opened in 1998 and closed in 2005",
    "chapter 12 has 340 pages",
    "about 1,250,000 people live there",
    "the price rose from 10.50 to 12.75 euros",
    "on 2021-03-14 at 10:45 we met",
    "the 3rd of 12 items weighs 2.5 kg",
    "version 3 of the licence and version 2.0.1 of the tool",
    "order 123456 of 14/05/2020 was shipped",
    "password=0a1b2c3d4e5f67 was reset",
    "id=7f3e9a12bc44 key=99ab12cd34ef56aa77",
    "win @ 50 % off",
    "follow @news4you and @live24",
    "room 101 and room 1024",
    "between 1914 and 1918 or 1939 and 1945",
    "size 4x6 and 10x12 cm",
    "1 2 3 4 5 6 7 8 9 10",
    "score 3-1 and then 2-2",
    "isbn 978-3-16-148410-0 in print",
    "table 4.1.2 shows 95% of 20,000 cases",
    "run 12.5 km in 58:30 min",
    "call 911 or 112",
)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]
                for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data as (kind, start, end), by kind and start."""
    spans = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _emails(text: str) -> Iterator[re.Match]:
    """Matches of _EMAIL, tried only from the start of the name before an @."""
    at = done = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found
            done = found.end()
        at = max(at + 1, done)


_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def shape(word: str) -> str:
    """Letters as a, digits as 9 and the rest as it is, with runs cut to 4."""
    kinds = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1", kinds)


def features(words: list[str], at: int) -> list[str]:
    """What the field sees of a word: its shape, its make-up and its neighbours' shapes."""
    own, core = words[at], words[at].strip(".,;:!?")
    digits = sum(c.isdigit() for c in own)
    around = [shape(words[i]) if 0 <= i < len(words) else "-" for i in (at - 1, at + 1)]
    return ["bias", f"shape {shape(core)}", f"digits {min(digits, 17)}",
            f"marks {''.join(sorted(set(re.sub(r'[a-zA-Z0-9]', '', core))))[:4]}",
            f"letters {any(c.isalpha() for c in core)} {'@' in core[1:-1]}",
            f"before {around[0]}", f"after {around[1]}"]


class ShapeField:
    """Linear-chain conditional random field with tags O, B-kind and I-kind."""

    tags = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))

    def __init__(self, lines: list[tuple[list[str], list[str]]], passes: int = 150,
                 penalty: float = 0.02):
        """Fit to lines of words and their tags by gradient steps on the likelihood."""
        names = sorted({f for words, _ in lines for i in range(len(words))
                        for f in features(words, i)})
        self.places = {f: i for i, f in enumerate(names)}
        n = len(self.tags)
        self.emit, self.move = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        # an inside tag must follow a tag of its kind; no run starts inside
        self.barred = np.zeros((n, n))
        for i in range(2, n, 2):
            self.barred[:, i] = -1e4
            self.barred[[i - 1, i], i] = 0
        self.start = self.barred[0].copy()
        runs = [run for line in lines for run in self._runs(*line)]
        sums_emit, sums_move = np.full(self.emit.shape, 1e-8), np.full(self.move.shape, 1e-8)
        for _ in range(passes):
            d_emit, d_move = -penalty * self.emit, -penalty * self.move
            for places, tags in runs:
                self._add_gradient(places, tags, d_emit, d_move)
            sums_emit += d_emit ** 2
            sums_move += d_move ** 2
            self.emit += 0.5 * d_emit / np.sqrt(sums_emit)
            self.move += 0.5 * d_move / np.sqrt(sums_move)
        self.emit[-1] = 0

    def _runs(self, words: list[str], tags: list[str]):
        for first, last in telling_runs(words):
            yield (np.array([self.look(words, i) for i in range(first, last)]),
                   [self.tags.index(t) for t in tags[first:last]])

    def look(self, words: list[str], at: int) -> list[int]:
        """Rows of the weights for a word; a feature not seen in training has weight 0."""
        return [self.places.get(f, len(self.places)) for f in features(words, at)]

    def _add_gradient(self, places, tags, d_emit, d_move) -> None:
        scores = self.emit[places].sum(axis=1)
        step = self.move + self.barred
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + self.start
        for i in range(1, len(scores)):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + step, axis=0)
        for i in range(len(scores) - 2, -1, -1):
            back[i] = np.logaddexp.reduce(step + scores[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for i, tag in enumerate(tags):
            slope = -np.exp(ahead[i] + back[i] - total)
            slope[tag] += 1
            np.add.at(d_emit, places[i], slope)
            if i:
                d_move -= np.exp(ahead[i - 1][:, None] + step + scores[i] + back[i] - total)
                d_move[tags[i - 1], tag] += 1

    def decode(self, runs: list[list[list[int]]]) -> list[list[int]]:
        """Best tags of each run of words, given as ``look`` gives them.

        Runs are decoded together, the longest first, so that at each step the
        ones that still go on are the first rows.
        """
        order = sorted(range(len(runs)), key=lambda r: -len(runs[r]))
        lengths = np.array([len(runs[r]) for r in order])
        step, best, froms = self.move + self.barred, [], []
        for i in range(int(lengths.max(initial=0))):
            going = int((lengths > i).sum())
            here = self.emit[np.array([runs[r][i] for r in order[:going]])].sum(axis=1)
            if i == 0:
                best.append(here + self.start)
                froms.append(np.zeros(here.shape, dtype=int))
            else:
                paths = best[-1][:going, :, None] + step
                froms.append(paths.argmax(axis=1))
                best.append(here + paths.max(axis=1))
        found: list[list[int]] = [[] for _ in runs]
        for row, r in enumerate(order):
            tag = int(best[len(runs[r]) - 1][row].argmax())
            for i in range(len(runs[r]) - 1, -1, -1):
                found[r].append(tag)
                tag = int(froms[i][row][tag])
            found[r].reverse()
        return found


def telling_runs(words: list[str]) -> list[tuple[int, int]]:
    """Runs of words with a digit or an @, as (first, last + 1)."""
    runs: list[tuple[int, int]] = []
    for at, word in enumerate(words):
        if _TELLING.search(word):
            if runs and runs[-1][1] == at:
                runs[-1] = (runs[-1][0], at + 1)
            else:
                runs.append((at, at + 1))
    return runs


def read_labelled_line(line: str) -> tuple[list[str], list[str]]:
    """Words and tags of a line in which [kind:...] marks the spans."""
    words, tags = [], []
    for kind, inside, outside in re.findall(r"\[(\w+):([^\]]*)\]|([^\[]+)", line):
        own = (inside or outside).split()
        words += own
        tags += [f"{'I' if i else 'B'}-{kind}" if kind else "O" for i in range(len(own))]
    return words, tags


def find_personal_data(docs: DataFrame, lines: tuple[str, ...] = LABELLED_LINES) -> DataFrame:
    """Personal data in each document.

    Returns ``doc_id``, ``base`` and ``spans``, both arrays of kind, start and
    end in code points (end exclusive), by kind and start. ``base`` holds what the
    patterns found; ``spans`` adds what the field found elsewhere. Null and
    empty texts have none. Repeated documents are rows of their own.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        ShapeField([read_labelled_line(line) for line in lines]))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = _find_all([t.as_py() or "" for t in batch.column("text")], shared.value)
            rows = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own]
                              for own in found], span) for found in (base, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows],
                                             names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, f"doc_id long, base {spans}, spans {spans}")


def _find_all(texts: list[str], field: ShapeField):
    """Pattern spans and all spans of each text; the field's runs are decoded together."""
    base, runs, places = [], [], []
    for number, text in enumerate(texts):
        telling = _TELLING.search(text)
        own = pattern_spans(text) if telling else []
        base.append(own)
        for words in _telling_words(text, telling.start() if telling else len(text)):
            seen = [m[0] if m else "" for m in words]
            runs.append([field.look(seen, i) for i in range(1, len(words) - 1)])
            places.append((number, words[1:-1]))
    more: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
    for (number, words), tags in zip(places, field.decode(runs), strict=True):
        for word, tag in zip(words, tags, strict=True):
            if tag:
                name = ShapeField.tags[tag]
                if name[0] == "I":
                    kind, start, _ = more[number].pop()
                    more[number].append((kind, start, word.end()))
                else:
                    more[number].append((name[2:], *word.span()))
    every = []
    for number, text in enumerate(texts):
        added = []
        for kind, start, end in more.get(number, ()):
            while end > start + 1 and text[end - 1] in ".,;:!?":
                end -= 1
            if not any(a < end and start < b for _, a, b in base[number]):
                added.append((kind, start, end))
        every.append(sorted([*base[number], *added],
                            key=lambda s: (KINDS.index(s[0]), s[1], s[2])))
    return base, every


def _telling_words(text: str, at: int) -> Iterator[list[re.Match | None]]:
    """Runs of words with a digit or an @, each with the word before and after it."""
    run: list[re.Match | None] = []
    while telling := _TELLING.search(text, at):
        start = telling.start()
        while start and not text[start - 1].isspace():
            start -= 1
        before = start
        while before and text[before - 1].isspace():
            before -= 1
        first = before
        while first and not text[first - 1].isspace():
            first -= 1
        run = [_WORD.match(text, first) if first < before else None]
        while (word := _WORD.search(text, start)) and _TELLING.search(word[0]):
            run.append(word)
            start = word.end()
        yield [*run, word]
        at = start
