"""Personal data in texts: anchors found in one pass, each expanded by a local parser."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import change_texts, map_text, strings, table

#: In the order in which spans with the same start are listed. The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "url", "secret", "account")
BASE = KINDS[:4]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"'`]*[^\s<>\"'`.,;:!?)\]}]")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([A-Za-z0-9+/_.~-]{12,})")
ACCOUNT = re.compile(r"[ \t]{0,3}(?:number|no|nr)?[ \t.:#]{0,4}((?:[A-Z]{2})?[0-9](?:[ -]?[A-Z0-9]){6,32})(?![A-Za-z0-9])")

#: Cues that announce a value, with the kind of the value.
CUES = {"http://": "url", "https://": "url", "AKIA": "key", "password": "secret", "passwd": "secret",
        "secret": "secret", "token": "secret", "api_key": "secret", "apikey": "secret",
        "iban": "account", "account": "account", "acct": "account"}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for cue, kind in CUES.items():
        for form in {cue} if kind == "key" else {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in ``text``, by start and then kind; ends are exclusive.

    One automaton pass finds at-signs, plus signs, digits and cue words. From each the parser of its
    kind walks outwards to the boundaries and validates what lies between. ``free`` holds the place
    where the last candidate of a kind ended, valid or not, so candidates of a kind never overlap.
    """
    spans = []
    free = dict.fromkeys(("email", "digits", *KINDS), 0)

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (kind, length) in _anchors().iter(text):
        at = last - length + 1
        if kind == "digit":
            if at < free["digits"]:
                continue
            free["digits"] = DIGITS.match(text, at).end()
            if at >= free["ip"] and (m := IP.match(text, at)):
                keep("ip", at, m.end(), all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m.groups()))
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                keep("card", at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif kind == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep("email", start, m.end())
        elif kind == "plus":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                keep("phone", at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15)
        elif kind == "url":
            if at >= free["url"] and (m := URL.match(text, last + 1)):
                keep("url", at, m.end())
        elif kind == "key":
            if at >= free["secret"] and not text[at - 1:at].isalnum() and (m := ACCESS_KEY.match(text, last + 1)):
                keep("secret", at, m.end())
        elif at >= free[kind] and (m := (SECRET if kind == "secret" else ACCOUNT).match(text, last + 1)):
            if kind == "secret" or sum(map(str.isdigit, m[1])) >= 7:
                keep(kind, m.start(1), m.end(1))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _find(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = strings(batch.column("text"))
    found = [find_spans(x) for x in texts]
    rows = {"doc_id": batch.column("doc_id"),
            "spans": pa.array(map(_listed, found), pa.string()),
            "base_spans": pa.array((_listed([x for x in spans if x[2] in BASE]) for spans in found), pa.string()),
            "redacted": pa.array(map(redact, texts, found), pa.string())}
    for kind in BASE:
        rows[f"n_{kind}"] = pa.array([sum(x[2] == kind for x in spans) for spans in found], pa.int64())
    return pa.RecordBatch.from_pydict(rows)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``text`` per row of ``docs``, and the text with them replaced.

    Returns doc_id, spans and base_spans (kind:start:end in code points, comma-joined), redacted, and
    a count for each base kind. A null text counts as empty: no spans, redacted to an empty text.
    Repeated rows are treated alike, other columns are not read, and an empty table gives no rows.
    """
    return map_text(docs.select("doc_id", "text"), _find,
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans string, base_spans string, redacted string, "
                    + ", ".join(f"n_{kind} long" for kind in BASE))


def redact_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kinds; texts without any stay as they are."""
    return change_texts(docs, lambda texts: [redact(text, find_spans(text)) for text in texts])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts, a digest of the base spans, and all spans."""
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *[f"n_{kind}" for kind in BASE], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
