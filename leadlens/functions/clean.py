"""Column expressions that clean raw landed values.

Every rule is one Spark SQL expression (built here as text and parsed once
by the JVM), so cleaning runs on the executors inside the generated code of
a projection; nothing goes through a Python worker.  The one operation Spark
lacks, Unicode NFC normalisation, calls the ICU normaliser that ships with
Spark through ``java_method``.

Rules that look at a value several times bind it once with ``let``
(``element_at(transform(array(v), x -> ...), 1)``): without it each use would
copy the whole upstream expression, and the copies multiply down a chain of
cleaning steps.  Lambda bodies only ever refer to their own variables.  Columns
and variables need no binding; compiled code reads them as often as it likes.

Inputs are column names (dotted paths allowed) or ``Sql`` expression text.
Each cleaner returns NULL for a missing value (never an empty string).
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mean "no value" when they are the whole (trimmed) text, any case.
MISSING_TOKENS = ["none", "null", "nan", "undefined"]

# Flag spellings, compared after trimming and lowercasing.
TRUE_WORDS = ["1", "true", "t", "yes", "y"]
FALSE_WORDS = ["0", "false", "f", "no", "n"]

# C0 controls that are dropped outright (TAB, LF and CR are turned into spaces).
_CONTROLS = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f]"
_LINE_BREAKS = "[\\r\\n\\t]+"
# Unicode-aware white space, as Python's str.isspace sees it.
_WS_RUN = "(?U)\\s{2,}"
_WS_EDGES = "(?U)^\\s+|\\s+$"
# Text that the rules leave as is: printable ASCII words separated by single
# spaces. One pass from the start, without going back, tells it.
PLAIN = "^[!-~]+(?:\\x20[!-~]+)*+\\z"
_PLAIN_WORD = "^[!-~]+\\z"
_PLAIN_ID = "^[0-9A-Za-z_-]+\\z"
_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

_ISO = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    "(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    "(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# ISO 8601 date or date-time, optional seconds, fraction and zone (UTC when
# absent, as the session runs in UTC).
_ISO_FORMAT = "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSSSSS]]][XXX]"

_NFC_CALL = "java_method('com.ibm.icu.text.Normalizer', 'compose', {x}, false)"
# The usual ISO 8601 time, which Spark's own cast reads just as well and much faster.
_PLAIN_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]{1,6})?Z\\z"
_names = itertools.count(1)
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*$")


class Sql(str):
    """Spark SQL expression text (as opposed to a column name)."""


class Either(Sql):
    """One column, or another where the first is NULL or empty."""

    columns: tuple[str, str]


def sql(value: str | Sql) -> str:
    """SQL text of a column name or expression."""
    if isinstance(value, Sql):
        return f"({value})"
    if _IDENT.match(value):
        return ".".join(f"`{p}`" for p in value.split("."))
    raise ValueError(f"not a column name: {value!r}")


def _raw(pattern: str) -> str:
    return f"r'{pattern}'"


def _lit(value: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strs(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def let(value: str, body) -> Sql:
    """Bind SQL ``value`` once to a fresh lambda variable passed to ``body``."""
    v = f"_v{next(_names)}"
    return Sql(f"element_at(transform(array({value}), {v} -> {body(v)}), 1)")


def bound(c: str | Sql, body) -> Sql:
    """``body`` of a column or variable itself, and of any other expression bound by ``let``."""
    if isinstance(c, Either):  # the rule of either column: choosing first would take a lambda, which is never compiled
        a, b = c.columns
        return Sql(f"CASE WHEN {a} IS NULL OR {a} = '' THEN {body(b)} ELSE {body(a)} END")
    return Sql(body(sql(c))) if _IDENT.match(c) else let(sql(c), body)


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, {_raw(_WS_EDGES)}, '')"


def _trimmed(c: str | Sql) -> Sql:
    """A value without white space at its ends; a single plain word has none."""
    return bound(c, lambda x: f"CASE WHEN {x} RLIKE {_raw(_PLAIN_WORD)} THEN {x} ELSE {_utrim(x)} END")


def _missing(x: str) -> str:
    longest = max(map(len, MISSING_TOKENS))
    return f"CASE WHEN {x} = '' OR (length({x}) <= {longest} AND lower({x}) IN ({_strs(MISSING_TOKENS)})) THEN NULL ELSE {x} END"


def _nfc(x: str) -> str:
    return f"CASE WHEN octet_length({x}) = length({x}) THEN {x} WHEN {x} IS NOT NULL THEN {_NFC_CALL.format(x=x)} END"


def _full_text(x: str) -> str:
    step1 = f"regexp_replace(regexp_replace({x}, {_raw(_CONTROLS)}, ''), {_raw(_LINE_BREAKS)}, ' ')"
    return let(
        step1,
        lambda a: let(
            _utrim(f"regexp_replace({_nfc(a)}, {_raw(_WS_RUN)}, ' ')"),
            _missing,
        ),
    )


def text_sql(c: str | Sql, max_len: int | None = None) -> Sql:
    def body(x: str) -> str:
        plain, full = f"{x} RLIKE {_raw(PLAIN)}", _full_text(x)
        if max_len is not None:
            plain = f"length({x}) <= {int(max_len)} AND {plain}"
            full = _utrim(f"substring({full}, 1, {int(max_len)})")
        return f"CASE WHEN {plain} THEN {_missing(x)} ELSE {full} END"

    return bound(c, body)


def id_sql(c: str | Sql) -> Sql:
    def body(x: str) -> str:
        kept = f"regexp_replace({text_sql(Sql(x))}, {_raw('[^\\p{L}\\p{N}_-]')}, '')"
        other = let(kept, lambda v: f"CASE WHEN {v} <> '' THEN {v} END")
        return f"CASE WHEN {x} RLIKE {_raw(_PLAIN_ID)} THEN {_missing(x)} ELSE {other} END"

    return bound(c, body)


def time_sql(c: str | Sql) -> Sql:
    def epoch(n: str) -> str:
        secs = (
            f"CAST(CASE WHEN {n} >= 1000000000000 OR {n} <= -1000000000000 "
            f"THEN ({n} - pmod({n}, 1000)) div 1000 ELSE {n} END AS BIGINT)"
        )
        return let(secs, lambda s: f"CASE WHEN {s} BETWEEN {_MIN_EPOCH} AND {_MAX_EPOCH} THEN timestamp_seconds({s}) END")

    def body(t: str) -> str:
        iso = (
            f"CASE WHEN {t} RLIKE {_raw(_ISO)} AND left({t}, 4) <> '0000' "
            f"THEN replace(replace({t}, ' ', 'T'), ',', '.') END"
        )
        parsed = f"date_trunc('MILLISECOND', try_to_timestamp({iso}, {_lit(_ISO_FORMAT)}))"
        return f"CASE WHEN {t} RLIKE '^-?[0-9]+$' THEN {let(f'try_cast({t} AS BIGINT)', epoch)} ELSE {parsed} END"

    def quick(x: str) -> str:
        plain = f"{x} RLIKE {_raw(_PLAIN_TIME)} AND left({x}, 4) <> '0000'"
        return f"CASE WHEN {plain} THEN date_trunc('MILLISECOND', try_cast({x} AS TIMESTAMP)) ELSE {let(_trimmed(Sql(x)), body)} END"

    return bound(c, quick)


def int_sql(c: str | Sql, dtype: str = "int") -> Sql:
    def body(t: str) -> str:
        whole = f"try_cast(CASE WHEN {t} RLIKE '^[+-]?[0-9]+$' THEN try_cast({t} AS DECIMAL(38,0)) END AS BIGINT)"
        number = f"try_cast(CASE WHEN {t} RLIKE {_raw(_DECIMAL)} THEN try_cast({t} AS DECIMAL(38,6)) END AS BIGINT)"
        return f"try_cast(coalesce({whole}, {number}) AS {dtype})"

    return let(_trimmed(c), body)


def either_sql(a: str | Sql, b: str | Sql) -> Sql:
    """``a / b``: field a, or b when a is NULL or empty (before cleaning).
    Both values enter the lambda as arguments, never as outer references."""
    chosen = let(
        f"named_struct('a', {sql(a)}, 'b', {sql(b)})",
        lambda p: f"CASE WHEN {p}.a IS NULL OR {p}.a = '' THEN {p}.b ELSE {p}.a END",
    )
    if isinstance(a, Sql) or isinstance(b, Sql):
        return chosen
    chosen = Either(chosen)
    chosen.columns = sql(a), sql(b)
    return chosen


# ---------------------------------------------------------------------------
# Public column functions
# ---------------------------------------------------------------------------


def nfc(c: str | Sql) -> Column:
    """Unicode NFC of a string column; ASCII values skip the call."""
    return F.expr(let(sql(c), _nfc))


def utrim(c: str | Sql) -> Column:
    """Trim Unicode white space (NBSP, ideographic space, ...) at both ends."""
    return F.expr(_utrim(sql(c)))


def clean_text(c: str | Sql, max_len: int | None = None) -> Column:
    """Text rule: drop controls, one space per CR/LF/TAB run, NFC, collapse
    white-space runs, trim, map missing words to NULL, cap and trim again.
    Plain values (printable ASCII words with single spaces) take a short path
    with one pattern test; only the rest run the full chain."""
    return F.expr(text_sql(c, max_len))


def clean_id(c: str | Sql) -> Column:
    """Identifier rule: text, then keep Unicode letters, digits, '-' and '_'."""
    return F.expr(id_sql(c))


def clean_email(c: str | Sql, max_len: int = 254) -> Column:
    """Email rule: text, lowercased; values without '@' are kept."""
    return F.expr(f"lower({text_sql(c, max_len)})")


def clean_phone(c: str | Sql, max_len: int = 20) -> Column:
    """Phone rule: keep digits, and '+' only when it leads the trimmed value."""
    def body(t: str) -> str:
        return let(
            f"regexp_replace({t}, '[^0-9]', '')",
            lambda d: (
                f"CASE WHEN {d} <> '' THEN substring(CASE WHEN left({t}, 1) = '+' "
                f"THEN concat('+', {d}) ELSE {d} END, 1, {int(max_len)}) END"
            ),
        )

    return F.expr(let(_trimmed(c), body))


def clean_flag(c: str | Sql) -> Column:
    """Flag rule: 1/true/t/yes/y -> true, 0/false/f/no/n -> false, else NULL."""
    return F.expr(
        let(
            f"lower({_utrim(sql(c))})",
            lambda s: f"CASE WHEN {s} IN ({_strs(TRUE_WORDS)}) THEN true WHEN {s} IN ({_strs(FALSE_WORDS)}) THEN false END",
        )
    )


def clean_int(c: str | Sql, dtype: str = "int") -> Column:
    """Integer rule: integer text, else a decimal number cut toward zero."""
    return F.expr(int_sql(c, dtype))


def clean_decimal_whole(c: str | Sql) -> Column:
    """Money rule: the integer rule as decimal(18,2), so cents are dropped."""
    return F.expr(f"try_cast({int_sql(c, 'bigint')} AS DECIMAL(18,2))")


def clean_time(c: str | Sql) -> Column:
    """Time rule: epoch seconds or milliseconds as digits (milliseconds floored
    to whole seconds), or ISO 8601 (no zone means UTC) cut to milliseconds.
    The shape is checked with one pattern first, because Spark's own parser
    would also accept text such as a bare year."""
    return F.expr(time_sql(c))


def clean_date(c: str | Sql) -> Column:
    """Date rule: text, first 10 characters as yyyy-MM-dd, else NULL."""
    return F.expr(
        let(
            f"substring({text_sql(c)}, 1, 10)",
            lambda s: (
                f"CASE WHEN {s} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' AND left({s}, 4) <> '0000' "
                f"THEN CAST(try_to_timestamp({s}, 'yyyy-MM-dd') AS DATE) END"
            ),
        )
    )


def clean_list(c: str | Sql) -> Column:
    """List rule: skip null and empty items, clean the rest by the text rule
    (an item cleaning to NULL leaves an empty slot), join with '|'."""
    e = f"_v{next(_names)}"
    items = f"filter({sql(c)}, {e} -> {e} IS NOT NULL AND {e} <> '')"
    cleaned = f"transform({items}, {e} -> coalesce({text_sql(Sql(e))}, ''))"
    return F.expr(let(f"array_join({cleaned}, '|')", lambda j: f"CASE WHEN {j} <> '' THEN {j} END"))


def either(a: str | Sql, b: str | Sql) -> Sql:
    """``a / b`` as SQL text, for use as the input of a cleaner."""
    return either_sql(a, b)


def to_ms(c: str | Column) -> Column:
    """A timestamp cut to whole milliseconds."""
    return F.date_trunc("millisecond", F.col(c) if isinstance(c, str) else c)
