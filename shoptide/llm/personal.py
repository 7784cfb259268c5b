"""Personal data in texts: find anchors in one pass, then let a parser for each kind settle where the span begins and ends.

An Aho-Corasick automaton reports at-signs, plus signs, digits, web schemes and
cue words such as IBAN or phone.  Only from there is the text read on, so prose
without anchors costs one pass.  Every parser reads a stretch of text once,
which keeps very long texts linear.

Four kinds are found by their plain form alone (email, ip, card, phone).  Cues
and other spellings add more spans of these kinds, and accounts and logins.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login")

# Cue words, and which parser reads what follows them.
CUES = {
    "iban": "iban", "account": "account", "acct": "account", "konto": "account", "cuenta": "account", "compte": "account",
    "ssn": "social", "social security": "social", "phone": "number", "tel": "number", "fax": "number", "mobile": "number",
    "ip": "address", "ipv6": "address",
}
SIGNS = {"@": "at", "＠": "at", "%40": "at", "[at]": "at", "(at)": "at", "+": "plus", "://": "scheme"}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ANY_DOMAIN = re.compile(r"[^\W_][\w-]*(?:(?:\.| ?[\[(]dot[\])] ?)[^\W_][\w-]*)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@:?#]+")
AFTER_CUE = r"(?: ?(?:no|nr|number|num)\b)?[ .:#=]{0,3}?"
AFTER = {
    "iban": re.compile(AFTER_CUE + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "account": re.compile(AFTER_CUE + r"([0-9](?:[ -]?[0-9]){5,17})(?![0-9])"),
    "social": re.compile(AFTER_CUE + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"),
    "number": re.compile(AFTER_CUE + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"),
    "address": re.compile(AFTER_CUE + r"([0-9A-Fa-f:]{2,39})(?![0-9A-Za-z:])"),
}
CUE_KINDS = {"iban": "account", "account": "account", "social": "account", "number": "phone", "address": "ip"}


def passes_luhn(number: str) -> bool:
    """Whether the digits of a card number agree with its last one."""
    digits = [int(d) for d in number if d.isdigit()][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _is_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return len(text) >= 15 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _is_social(text: str) -> bool:
    digits = re.sub("[ -]", "", text)
    return len(digits) == 9 and digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _is_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


VALID = {"iban": _is_iban, "account": lambda _: True, "social": _is_social, "number": lambda _: True, "address": _is_ipv6}


@lru_cache(maxsize=1)
def _anchors():
    """The automaton of this process, kept for the tasks that follow."""
    import ahocorasick
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for sign, use in SIGNS.items():
        found.add_word(sign, (use, len(sign)))
    for cue, use in CUES.items():
        for spelling in (cue, cue.capitalize(), cue.upper()):
            found.add_word(spelling, (use, len(cue)))
    found.make_automaton()
    return found


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _back(text: str, place: int, floor: int, inside) -> int:
    while place > floor and inside(text[place - 1]):
        place -= 1
    return place


def _wide_email(text: str, place: int, after: int, floor: int) -> tuple[int, int] | None:
    """An address with letters of any script, or with its signs spelt out."""
    spelt = text[place] in "[("
    domain = ANY_DOMAIN.match(text, after + (spelt and text[after:after + 1] == " "))
    if not domain:
        return None
    last = place - (spelt and place > floor and text[place - 1] == " ")
    first = _back(text, last, floor, lambda c: c.isalnum() or c in "._%+-")
    while first < last and not text[first].isalnum():
        first += 1
    return (first, domain.end()) if first < last else None


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Spans as (kind's index in KINDS, start, end, plain), by kind and start; ends are exclusive.

    Plain spans are those of the first four kinds in their usual form, and do not
    overlap within a kind.  Others are added unless a span of their kind that
    starts no later holds them already.
    """
    spans = []
    after_email = after_ip = after_card = after_wide = 0
    for last, (use, length) in _anchors().iter(text):
        place, after = last + 1 - length, last + 1
        if use == "digit":
            if place >= after_card:
                found = CARD.match(text, place)
                after_card = found.end() if found else after
                if found and 13 <= sum(map(str.isdigit, found[0])) <= 19 and passes_luhn(found[0]):
                    spans.append((2, place, after_card, True))
            if place >= after_ip:
                found = IP.match(text, place)
                after_ip = (found or DIGITS.match(text, place)).end()
                if found and all(map(_small, found.groups())):
                    spans.append((1, place, after_ip, True))
        elif use == "plus":
            found = PHONE.match(text, place)
            if found and 9 <= sum(map(str.isdigit, found[0])) <= 15:
                spans.append((3, place, found.end(), True))
        elif use == "at":
            first = _back(text, place, after_email, LOCAL.__contains__) if text[place] == "@" else place
            domain = DOMAIN.match(text, after) if first < place else None
            if domain:
                after_email = domain.end()
                spans.append((0, first, after_email, True))
            wide = _wide_email(text, place, after, after_wide)
            after_wide = after
            if wide:
                spans.append((0, *wide, False))
        elif use == "scheme":
            found = LOGIN.match(text, after)
            if found:
                spans.append((5, *found.span(), False))
        elif not text[max(place - 1, 0):place].isalnum() and not text[after:after + 1].isalpha():
            found = AFTER[use].match(text, after)
            number = found[1] if found else ""
            while number and not VALID[use](number):
                number = number.rpartition(" ")[0]  # words in capitals may follow it
            if number:
                spans.append((KINDS.index(CUE_KINDS[use]), found.start(1), found.start(1) + len(number), False))
    kept, reach = [], [0] * len(KINDS)
    for kind, first, end, usual in sorted(spans, key=lambda span: (span[0], span[1], not span[3], -span[2])):
        if usual or end > reach[kind]:
            kept.append((kind, first, end, usual))
            reach[kind] = max(reach[kind], end)
    return kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of docs (doc_id, text), in code points, ordered by kind and start.

    Each span has its kind, start, end (exclusive) and whether it was found by
    its plain form.  A null or empty text has none.  Other columns are ignored,
    and repeated rows are searched alike.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": start, "end": end, "plain": plain}
                      for kind, start, end, plain in find_spans(text.as_py() or "")] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: long, end: long, plain: boolean>>")
