"""Finding personal data from anchors.

An Aho-Corasick automaton finds the few places where personal data can be:
at-signs, schemes, plus signs, neighbouring digits and words that announce
an identifier.  Around each, a small parser finds where the address, number
or account begins and ends and checks it.  Text without anchors is read
once and never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
DIGITS = "0123456789"
#: Words before an account, document or tax number, in any case.
CUES = ("iban", "account", "acct", "passport", "ssn", "licence", "license no", "tax id")
#: Characters of an IBAN by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
AFTER_CUE = r"(?i:\.|\x20?(?:no\.?|number|id))?\x20?[:#=]?\x20?"
#: A date or a range of years, not an account number.
DATES = r"(?:(?:19|20)[0-9]{2}(?:-[0-9]{2,4}){1,2}|(?:[0-9]{1,2}-){2}(?:19|20)[0-9]{2})(?![A-Za-z0-9-])"
ACCOUNT = re.compile(AFTER_CUE + rf"((?!{DATES})(?=[A-Z0-9-]*[0-9]{{4}})[A-Z0-9][A-Z0-9-]{{4,33}})(?![A-Za-z0-9])", re.ASCII)
IBAN = re.compile(AFTER_CUE + r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})", re.ASCII)


@lru_cache(1)
def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    words = {"@": "email", "+": "phone", "://": "login"} | {f"{d}.": "ip" for d in DIGITS}
    words |= {f"{a}{gap}{b}": "card" for a in DIGITS for b in DIGITS for gap in ("", " ", "-")}
    words |= {form: "account" for cue in CUES for form in map("".join, product(*({c, c.upper()} for c in cue)))}
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def back(text: str, at: int, low: int, allowed: frozenset | str) -> int:
    while at > low and text[at - 1] in allowed:
        at -= 1
    return at


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the IBAN after a cue, with or without single spaces; None if its length or check digits are wrong."""
    if not (m := IBAN.match(text, at)):
        return None
    places, size = [i for i in range(*m.span(1)) if text[i] != " "], IBAN_SIZES.get(m[1][:2], 99)
    if len(places) < size or text[places[size - 1] + 1 : places[size - 1] + 2].isalnum():
        return None
    number = "".join(str(int(text[i], 36)) for i in places[4:size] + places[:4])
    return (places[0], places[size - 1] + 1) if int(number) % 97 == 1 else None


def boundaries(kind: str, text: str, at: int, size: int, low: int) -> tuple[int, int, bool] | None:
    """Start, end and validity of what surrounds an anchor; None if nothing has the form.  ``low``: where the last of the kind ended."""
    if kind == "email":
        start = back(text, at, low, LOCAL)
        m = DOMAIN.match(text, at) if start < at else None
        return m and (start, m.end(), True)
    if kind == "ip":
        m = IP.match(text, start := back(text, at, low, DIGITS))
        return m and (start, m.end(), all(int(x[-4:]) <= 255 and not x[:-4].strip("0") for x in m.groups()))
    if kind == "card":
        m = CARD.match(text, at)
        digits = re.sub("[^0-9]", "", m[0])
        return at, m.end(), 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        m = PHONE.match(text, at)
        return m and (at, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
    if kind == "account" and (found := iban(text, at + size)):
        return *found, True
    m = LOGIN.match(text, at) if kind == "login" else ACCOUNT.match(text, at + size)
    return m and (*m.span(1), True)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all personal data, sorted; per kind leftmost and without overlap."""
    found, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in anchors().iter(text):
        at = last + 1 - size
        if at >= ends[kind] and (hit := boundaries(kind, text, at, size, ends[kind])):
            start, ends[kind], valid = hit
            if valid:
                found.append((start, KINDS.index(kind), ends[kind]))
    return sorted(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` (kind, start, end in code points, end exclusive) of every row's whole text.

    A null text has none.  Rows that repeat an id are kept each; other
    columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text.as_py() or "")] for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(span))})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>")
