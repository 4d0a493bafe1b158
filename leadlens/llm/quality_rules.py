"""Rule-based quality filter as a short-circuit cascade, in built-in functions only.

A document is kept if it breaks no rule. Rules run one after the other until one
rejects the text, so their order decides only what the filter costs: each rule's
cost and share of rejections are measured on a sample, and the rules that reject
most for their cost go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import saved

#: Rows on which the rules' costs and rejections are measured; this never changes a verdict.
SAMPLE_ROWS = 2000
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A name and the condition under which a row is rejected; a null condition rejects nothing."""

    name: str
    rejects: Column


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    This holds even where Spark moves a filter below the column that holds the
    value, which would otherwise compute it anew for every element of a loop.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The text's words; none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def symbol_count(text: Column) -> Column:
    """Characters of a text that prose hardly uses."""
    whole = F.coalesce(text, F.lit(""))
    return (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside windows of ``window`` words that the text holds twice or more, the first included.

    Windows are compared by 64-bit hashes. Texts without a repeated window, most
    of them, are done after one look for duplicates; the others sort their
    windows, so a long text takes little more than linear time.
    """

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def repeated(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        return let(ordered, places_of_equal)

    def places_of_equal(s: Column) -> Column:
        equal = F.filter(s, lambda x, i: F.get(s, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(s, i + 1)["hash"].eqNullSafe(x["hash"]))
        return F.sort_array(F.transform(equal, lambda x: x["place"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words"))
        step = lambda done, p: F.struct(p.alias("last"), (done["words"] + F.least(F.lit(window), p - done["last"])).alias("words"))
        return F.aggregate(places, start, step, lambda done: done["words"])

    def counted(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(repeated(h)))

    return let(words, lambda w: F.when(F.size(w) < window, 0).otherwise(let(hashes(w), counted))).cast("long")


def cheapest_first(rows: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected share per second, both measured on up to ``sample_rows`` rows."""
    sample = saved(rows.limit(sample_rows), "rule-sample")

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))  # opens the files and starts the tasks once, so that no rule pays for it
    base = run(F.lit(False))[0]
    worth = {}
    for rule in rules:
        seconds, rejected = run(rule.rejects)
        worth[rule.name] = rejected / max(seconds - base, 1e-3)
    return sorted(rules, key=lambda r: (-worth[r.name], r.name))


def passes(rules: list[Rule]) -> Column:
    """True where no rule rejects the row; a rule is not evaluated once an earlier one has rejected it."""
    if not rules:
        return F.lit(True)
    cascade = F.when(rules[0].rejects, False)
    for rule in rules[1:]:
        cascade = cascade.when(rule.rejects, False)
    return cascade.otherwise(True)


def prose_rules(text: str = "text") -> list[Rule]:
    """Rules that reject what is no running text, over the columns of :func:`measured`."""
    n, whole = F.col("n_words"), F.coalesce(F.col(text), F.lit(""))
    capitals = F.length(whole) - F.length(F.regexp_replace(whole, "[A-Z]", ""))
    small = F.length(whole) - F.length(F.regexp_replace(whole, "[a-z]", ""))
    return [
        Rule("few words", n < 50),
        Rule("repeated windows", 100 * F.col("n_repeat_words") > 50 * n),
        Rule("symbols", 2 * F.col("n_symbols") > n),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size(F.split(whole, "\n"))),
        Rule("word length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
        Rule("capitals", capitals > small),
    ]


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with word, symbol, line and repetition counts; all 0 for a null text."""
    return (
        documents.withColumn("_words", words_of(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", symbol_count(F.col(text)))
        .withColumn("n_dup_lines", repeated_lines(F.col(text)))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")))
        .drop("_words")
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document: rejected for few or repeated words, or by the further prose rules."""
    rows = measured(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    rules = cheapest_first(rows, prose_rules())
    n = F.col("n_words")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((n < 50) | (100 * F.col("n_repeat_words") > 50 * n)).alias("base_failed"),
        passes(rules).alias("kept"),
    )
