"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, address schemes,
digits and the cue words of account identifiers.  Around each anchor a small
parser widens to the characters its kind may hold, splits the run into matches
and checks them.  A run holds every match that could touch the anchor, so the
matches equal those of a search over the whole text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS, DIGITS = string.ascii_letters, string.digits
NAME = LETTERS + DIGITS + "._%+-"  # before an email's at-sign

# For each kind found by shape: the characters a match may hold, its form, and
# the digits or parts it needs.
SHAPES = {
    "email": (NAME + "@", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")),
    "ip": (DIGITS + ".", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")),
    "card": (DIGITS + " -", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    "phone": (DIGITS + "+ ().-", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
}
# The same search for IPs, written so that no number is tried again from its middle.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
RUNS = {kind: re.compile(f"[{re.escape(chars)}]+") for kind, (chars, _) in SHAPES.items()}
BACK = {kind: frozenset(chars) for kind, (chars, _) in SHAPES.items()}

# Addresses that name a person or an account after a scheme.
SCHEMES = ("mailto:", "tel:", "sip:", "skype:", "://")
ADDRESS = re.compile(r"(?:mailto|tel|sip|skype):[^\s<>\"']*[\w+]|[a-z][a-z0-9+.-]*://[^\s/@<>\"']+@[^\s<>\"']*\w", re.I)
# Words that announce an account identifier, and what may follow them.
CUES = ("iban", "account", "acct", "passport", "ssn", "token", "password", "api_key", "apikey", "secret")
INTRODUCTION = r"\s*+(?:no\.?|number|nr\.?|id)?\s*+[:=#]?\s*+[\"']?"
ACCOUNT = re.compile(INTRODUCTION + r"([A-Za-z0-9][A-Za-z0-9_-]{5,}(?: [A-Z0-9]{2,4}(?![a-z0-9]))*)", re.I)
INTRODUCTION = re.compile(INTRODUCTION, re.I)
KINDS = ("email", "ip", "card", "phone", "address", "account")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the ones before it."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind in ("card", "phone"):
        digits = "".join(c for c in found if c in DIGITS)
        return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
    return True


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in DIGITS:
        found.add_word(f"{digit}.", ("ip", 2))
        found.add_word(f"+{digit}", ("phone", 2))
        for next_digit in DIGITS:
            found.add_word(digit + next_digit, ("card", 2))
        for gap in " -":
            for next_digit in DIGITS:
                found.add_word(digit + gap + next_digit, ("card", 3))
    found.add_word("@", ("email", 1))
    for words, kind in ((SCHEMES, "address"), (CUES, "account")):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


ANCHORS = _anchors()


def _address(text: str, anchor: int, stop: int) -> tuple[int, int] | None:
    start = anchor
    while text[anchor] == ":" and start and (text[start - 1] in LETTERS or text[start - 1] in DIGITS + "+.-"):
        start -= 1
    found = ADDRESS.match(text, start)
    return found.span() if found and found.end() > stop else None


def _emails(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Emails of one run, from each at-sign outwards: the name ends at the sign before, the domain at the next."""
    at = text.find("@", start, end)
    while at >= 0:
        name = at - len(text[start:at]) + len(text[start:at].rstrip(NAME))
        domain = DOMAIN.match(text, at + 1, end)
        if name < at and domain:
            yield name, domain.end()
            start = domain.end()
        else:
            start = at + 1
        at = text.find("@", start, end)


def _matches(kind: str, text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """What a search of the run for the kind's form finds, in time proportional to its length."""
    if kind == "email":
        return _emails(text, start, end)
    return (m.span() for m in (IP if kind == "ip" else SHAPES[kind][1]).finditer(text, start, end))


class _Accounts:
    """Account identifiers after a cue.

    Many cues may stand in one long word; once that has too few digits, no later
    part of it is read again.
    """

    def __init__(self, text: str):
        self.text, self.barren = text, (0, 0)

    def after(self, anchor: int, stop: int) -> tuple[int, int] | None:
        if anchor and self.text[anchor - 1].isalpha():
            return None
        if self.barren[0] <= stop and INTRODUCTION.match(self.text, stop).end() < self.barren[1]:
            return None
        found = ACCOUNT.match(self.text, stop)
        if not found:
            return None
        # an identifier holds digits; a plain word after the cue is prose
        if sum(found[1].count(d) for d in DIGITS) >= 4:
            return found.span(1)
        self.barren = found.span(1)
        return None


def find_personal_data(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Spans by kind, in order and without overlaps within a kind; ends are exclusive.

    Email, IP, card and phone matches are the leftmost ones of their form, and
    one that fails its check is dropped with nothing tried in its place.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if not text:
        return spans
    done = dict.fromkeys(KINDS, 0)
    accounts = _Accounts(text)
    for last, (kind, length) in ANCHORS.iter(text):
        anchor = last + 1 - length
        if anchor < done[kind]:
            continue
        if kind in SHAPES:
            start = anchor
            while start > done[kind] and text[start - 1] in BACK[kind]:
                start -= 1
            run = RUNS[kind].match(text, start)
            done[kind] = run.end()
            spans[kind] += [(a, b) for a, b in _matches(kind, text, start, run.end()) if _valid(kind, text[a:b])]
        else:
            found = _address(text, anchor, last + 1) if kind == "address" else accounts.after(anchor, last + 1)
            if found and found[0] >= done[kind]:
                spans[kind].append(found)
                done[kind] = found[1]
    return spans


def mask(text: str | None, spans: dict[str, list[tuple[int, int]]]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, found in spans.items() for s, e in found):
        end = -end
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPAN = "array<struct<kind:string,start:int,end:int>>"


def with_personal_data(documents: DataFrame, text_col: str = "text", masked: bool = False) -> DataFrame:
    """Add ``personal_data``, the spans found in every whole text, by kind and then start.

    A null text counts as empty.  With ``masked``, the text column is replaced
    by its masked form (null stays null).  A column named ``personal_data`` is
    replaced.
    """
    @F.pandas_udf(f"spans {SPAN}, text string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_personal_data(text)
            listed = [{"kind": kind, "start": s, "end": e} for kind in KINDS for s, e in spans[kind]]
            rows.append((listed, mask(text, spans) if masked else None))
        return pd.DataFrame(rows, columns=["spans", "text"])

    # without this, Spark runs it a second time for a filter on its result
    find = find.asNondeterministic()
    found = documents.withColumn("__found", find(F.col(text_col)))
    found = found.withColumn("personal_data", F.col("__found.spans"))
    if masked:
        found = found.withColumn(text_col, F.col("__found.text"))
    return found.drop("__found")
