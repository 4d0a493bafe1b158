"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds at-signs, URL schemes and cues
such as "iban" or "account"; small parsers then expand each anchor to the
boundaries of an email address, a web address or an account and validate it.
Network addresses, card and phone numbers have no such anchor but their digits
and are matched by patterns that never look at a character twice as often as
the text is long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.columns import by_batch

#: Kinds with a fixed definition, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Further kinds that anchors lead to.
ADDED_KINDS = ("url", "account", "secret")
KINDS = BASE_KINDS + ADDED_KINDS
#: What a redacted text shows instead; plain web addresses stay readable.
REDACTED_KINDS = (*BASE_KINDS, "account", "secret")

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
_ADDRESS = re.compile(r"""[^\s/?#<>"'`]++[^\s<>"'`]*+""")
_IBAN = re.compile(r"[\s:#=.-]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?i:\s{0,2}(?:number|no|nr|id)\b)?[\s:#=.-]{0,4}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")
_ASSIGNED = re.compile(r"""["']?\s{0,2}[:=]\s{0,2}["']?""")
_SECRET = re.compile(r"""[^\s"',;]{6,}+""")
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

#: Words that announce an identifier, and the parser that reads on from them.
CUES = {
    "iban": "iban", "account": "account", "acct": "account", "konto": "account", "cuenta": "account", "compte": "account",
    "password": "secret", "passwd": "secret", "api_key": "secret", "apikey": "secret", "secret": "secret", "token": "secret",
}


@lru_cache(maxsize=1)
def _anchors():
    """The automaton over all anchors; cues in small, capital and title letters."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    automaton.add_word("@", (1, "at"))
    automaton.add_word("://", (3, "scheme"))
    automaton.add_word("AKIA", (4, "key"))
    for cue, parser in CUES.items():
        for form in {cue, cue.upper(), cue.title()}:
            automaton.add_word(form, (len(form), parser))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()


def _secret(text: str, after: int, taken: int) -> tuple[str, int, int] | None:
    """The whole value assigned to a cue, unless it starts in the last secret, which is not read again."""
    assigned = _ASSIGNED.match(text, after)
    m = _SECRET.match(text, assigned.end()) if assigned and assigned.end() >= taken else None
    return ("secret", m.start(), m.end()) if m else None


def _account(text: str, after: int, parser: str) -> tuple[str, int, int] | None:
    """What an identifier cue announces, read from the cue's end on."""
    m = _IBAN.match(text, after)
    if m:
        # The number may be followed by capital words: keep the longest valid beginning.
        end = m.end(1)
        while end - m.start(1) >= 15:
            if text[end - 1] != " " and iban_valid(text[m.start(1) : end].replace(" ", "")):
                return "account", m.start(1), end
            end -= 1
    m = _ACCOUNT.match(text, after) if parser == "account" else None
    return ("account", m.start(1), m.end(1)) if m else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each find, by start and then by kind."""
    if not text:
        return []
    found = list(_numbers(text))
    taken = dict.fromkeys(("email", *ADDED_KINDS), 0)  # end of the last find of each kind
    last_at = 0

    def add(kind: str, start: int, end: int) -> None:
        if start >= taken[kind]:
            found.append((kind, start, end))
            taken[kind] = end

    for end, (length, parser) in _anchors().iter(text):
        start, after = end - length + 1, end + 1
        if parser == "at":
            before = text[max(taken["email"], last_at) : start]
            local = len(before) - len(before.rstrip(_LOCAL))
            last_at = after
            if local and (m := _DOMAIN.match(text, after)):
                add("email", start - local, m.end())
        elif parser == "scheme":
            before = text[max(taken["url"], start - 20) : start]
            scheme = before[len(before.rstrip(_SCHEME_LETTERS)) :].lstrip("0123456789+.-")
            if scheme and (m := _ADDRESS.match(text, after)):
                add("url", start - len(scheme), after + len(m[0].rstrip(".,;:!?)]}")))
        elif parser == "key":
            if (m := _ACCESS_KEY.match(text, after)) and not text[max(0, start - 1) : start].isalnum():
                add("secret", start, m.end())
        elif not text[max(0, start - 1) : start].isalpha():
            span = _secret(text, after, taken["secret"]) if parser == "secret" else _account(text, after, parser)
            if span:
                add(*span)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(text: Column | str) -> Column:
    """Array of (kind, start, end) of each whole text; empty where a text is null, empty or clean."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py())] for t in texts], kind)

    return by_batch(spans, SPANS, text)


def redact(text: str | None) -> str | None:
    """The text with each find replaced by its kind in angle brackets; overlapping finds become one."""
    out, done = [], 0
    for kind, start, end in find_spans(text):
        if kind not in REDACTED_KINDS:
            continue
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redacted(text: Column | str) -> Column:
    """Each text without its personal data; nulls stay null and clean texts stay as they are."""
    return by_batch(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string", text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the base spans, and all spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = documents.select("doc_id", personal_data("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
