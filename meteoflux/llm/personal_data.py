"""Personal data in whole texts, plain or disguised, with offsets into the original text.

Plain identifiers are found as written. Disguised ones are found after a chain of transducers has
undone lookalike characters, spelled-out digits and "at"/"dot" spellings; each transducer carries
the source position of every character, so hits are reported where they stand in the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: if that fails, so does every later digit of it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of identifiers as written, leftmost first and apart within a kind."""
    spans = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            spans.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in match.group().split("."))):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _digits(match.group())
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


class _Lookalikes(dict):
    """Characters that read as one ASCII character: compatibility forms, foreign digits and letters."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


# Cyrillic and Greek letters drawn like Latin ones
_LOOKALIKES = _Lookalikes(str.maketrans("авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅαορνιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abekmhopctyxijsdABEKMHOPCTYXIJSaopviABEZHIKMNOPTYX"))

_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = rf"(?:{'|'.join(_DIGIT_WORDS)}|[0-9])"
_SPELLED = re.compile(rf"\b(?=[a-z]){_DIGIT}(?:[ ,.-]{{1,3}}{_DIGIT})+\b|(?<=\+){_DIGIT}(?:[ ,.-]{{1,3}}{_DIGIT})+\b", re.IGNORECASE)
_DIGIT_TOKEN = re.compile(_DIGIT, re.IGNORECASE)
_PLUS = re.compile(rf"\bplus[ ]{{1,3}}(?={_DIGIT}\b)", re.IGNORECASE)
_AT = re.compile(r"\s{0,3}[(\[{<]\s{0,3}(?:at|@)\s{0,3}[)\]}>]\s{0,3}|(?<=\w)\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}\s{0,3}[(\[{<]?\s{0,3}\bdot\b)", re.IGNORECASE)
_DOT = re.compile(r"\s{0,3}[(\[{<]\s{0,3}(?:dot|\.)\s{0,3}[)\]}>]\s{0,3}|(?<=\w)\s{1,3}dot\s{1,3}(?=\w)", re.IGNORECASE)
# Matches wherever one of the patterns above does, at less cost
_HINT = re.compile(r"\b(?:dot\b|plus[ ]|(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)[ ,.-])|[(\[{<]\s{0,3}(?:at|@|\.)\s{0,3}[)\]}>]|\+[0-9][ ,.-]", re.IGNORECASE)

Tape = tuple[str, np.ndarray, np.ndarray]  # text, and where each character starts and ends in the source


def _rewrite(tape: Tape, pattern: re.Pattern, output: Callable[[re.Match], list[tuple[str, int, int]]]) -> Tape:
    """Replace each match by (character, start, end) triples; all else is copied with its offsets."""
    text, starts, ends = tape
    parts, firsts, lasts, done = [], [], [], 0
    for match in pattern.finditer(text):
        made = output(match)
        parts += [text[done : match.start()], "".join(char for char, _, _ in made)]
        firsts += [starts[done : match.start()], starts[[start for _, start, _ in made]]]
        lasts += [ends[done : match.start()], ends[[end - 1 for _, _, end in made]]]
        done = match.end()
    if not done:
        return tape
    return "".join([*parts, text[done:]]), np.concatenate([*firsts, starts[done:]]), np.concatenate([*lasts, ends[done:]])


def _spelled(match: re.Match) -> list[tuple[str, int, int]]:
    return [
        (_DIGIT_WORDS.get(token.group().lower(), token.group()), match.start() + token.start(), match.start() + token.end())
        for token in _DIGIT_TOKEN.finditer(match.group())
    ]


def undisguise(text: str) -> Tape:
    """The text as a reader would say it, with the source offsets of each character."""
    tape = (text.translate(_LOOKALIKES), np.arange(len(text)), np.arange(1, len(text) + 1))
    tape = _rewrite(tape, _PLUS, lambda match: [("+", match.start(), match.end())])
    tape = _rewrite(tape, _SPELLED, _spelled)
    tape = _rewrite(tape, _AT, lambda match: [("@", match.start(), match.end())])
    return _rewrite(tape, _DOT, lambda match: [(".", match.start(), match.end())])


def _disguises(text: str) -> bool:
    """Whether `undisguise` would change the text."""
    return (not text.isascii() and text.translate(_LOOKALIKES) != text) or _HINT.search(text) is not None


def find_all(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, disguised), in order of start."""
    plain = find_plain(text)
    spans = [(*span, False) for span in plain]
    if _disguises(text):
        reading, starts, ends = undisguise(text)
        for start, kind, end in find_plain(reading):
            first, last = int(starts[start]), int(ends[end - 1])
            if text[first:last] != reading[start:end] and not any(k == kind and s < last and first < e for s, k, e in plain):
                spans.append((first, kind, last, True))
    return sorted(spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """E-mail and IP addresses, payment card and phone numbers of each text.

    documents needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id and `spans`, by start, with offsets in code points (end exclusive). A disguised span is
    left out where a plain one of its kind overlaps it. Null and empty texts have no spans.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end, "disguised": disguised} for start, kind, end, disguised in find_all(text.as_py() or "")]
                for text in batch["text"]
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    return documents.select("doc_id", "text").mapInArrow(work, schema)
