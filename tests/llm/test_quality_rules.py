"""Rule measures against a plain count over each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from leadlens.llm.quality_rules import Rule, cheapest_first, measured, passes, prose_rules

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> list[int]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["a", "b", "cé", "\U0001F600", "#", "\n", "\n\n", " ", "\t", "\xa0", "\x0b", "word"]
    odd = [None, "", " ", "\n", "one", "a b", "a b c", "a a a a", "x y z x y z", "same\nsame\nsame \n\n\n"]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)] + [" ".join(rng.choices("abcdefgh", k=6000))]


def test_measures_equal_a_plain_count(spark):
    given = texts()
    frame = spark.createDataFrame(list(enumerate(given)), "doc_id int, text string")
    for row in measured(frame).collect():
        assert [row[n] for n in NAMES] == counted(given[row.doc_id]), given[row.doc_id]


def test_order_of_rules_never_changes_a_verdict(spark):
    frame = measured(spark.createDataFrame([(t,) for t in texts()], "text string"))
    rules = prose_rules()
    ordered = cheapest_first(frame, rules, sample_rows=50)
    assert {r.name for r in ordered} == {r.name for r in rules}
    assert frame.where(passes(rules) != passes(ordered)).count() == 0
    assert frame.limit(0).select(passes(ordered)).count() == 0


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(1)
    prose = " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 9))) for _ in range(200)) + "."
    rows = [("prose", prose), ("capitals", prose.upper()), ("repeats", "buy now " * 100), ("symbols", prose.replace(" ", "*** ")), ("short", "Too short.")]
    frame = measured(spark.createDataFrame(rows, "name string, text string"))
    assert {r.name for r in frame.where(passes(prose_rules())).collect()} == {"prose"}


def test_null_conditions_reject_nothing(spark):
    assert spark.range(1).select(passes([Rule("unknown", F.lit(None).cast("boolean"))]).alias("kept")).first().kept
