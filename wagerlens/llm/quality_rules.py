"""Quality rules for documents, run as a short-circuit cascade.

Every document gets its base measures.  A document that passes the base rules
then has to pass every further rule, and stops at the first that it fails.  The
order of the rules decides how much work that takes, so each rule's cost and
share of rejections are measured on a sample of the table, and the rules with the
most rejections per second come first.  The order never changes the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.staging import let

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


LONG_LIST = 64


def _covered(places: Column) -> Column:
    """Words covered by runs of three that start at ``places``, in order."""
    new = lambda at, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - at, F.lit(3)))
    return F.aggregate(F.transform(places, new), F.lit(0), lambda total, x: total + x)


def _places_by_sorting(runs: Column) -> Column:
    """Places of runs that occur more than once, for texts with many different ones."""

    def twice(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(ordered, other)["run"] == x["run"], F.lit(False))
        found = F.filter(ordered, lambda x, j: same(x, j + 1) | F.when(j > 0, same(x, j - 1)).otherwise(False))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    return let(F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))), twice)


def with_repeated_words(documents: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a run of three words found at least twice in the text."""
    run = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    runs = F.when(F.size("words") < 4, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("words") - 3), run)
    )
    places = F.when(
        F.size("again") <= LONG_LIST,
        F.filter(F.transform("runs", lambda x, i: F.when(F.array_contains("again", x), i)), lambda i: i.isNotNull()),
    ).otherwise(_places_by_sorting(F.col("runs")))
    return (
        documents.withColumn("runs", runs)
        .withColumn("ordered", F.sort_array("runs"))
        .withColumn("again", F.array_distinct(F.filter("ordered", lambda x, i: x == F.get("ordered", i + 1))))
        .withColumn("n_repeat_words", F.when(F.size("again") == 0, 0).otherwise(let(places, _covered)).cast("long"))
        .drop("runs", "ordered", "again")
    )


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the base measures; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    parts = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"), lines.alias("lines")
    )
    return with_repeated_words(parts).select(
        "doc_id", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_repeat_words",
    )


def rules() -> dict[str, Column]:
    """Condition under which a document fails each rule, given its measures."""
    n = F.greatest("n_words", F.lit(1))
    count = lambda others: F.length(F.regexp_replace("text", others, ""))
    return {
        "word_length": ~(F.col("word_chars") / n).between(2, 15),
        "symbols": F.col("n_symbols") > 0.5 * n,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.greatest("n_lines", F.lit(1)),
        "capitals": count("\\P{Lu}+") > 0.5 * F.col("word_chars"),
        "digits": count("[^0-9]+") > 0.3 * F.col("word_chars"),
        "letters": count("\\P{L}+") < 0.5 * F.col("word_chars"),
        "cut_lines": F.regexp_count("text", F.lit("(\\.\\.\\.|\\u2026)[\\x20\\t\\r]*(\n|$)")) > 0.3 * F.greatest("n_lines", F.lit(1)),
    }


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def order_rules(sample: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on ``sample``, best first."""
    sample = sample.persist()
    sample.count()
    gain = {}
    for name, failed in conditions.items():
        began = time.perf_counter()
        rejected = sample.select(F.count_if(failed)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(gain, key=lambda name: -gain[name])


def apply_rules(documents: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """``doc_id``, the base measures, ``base_failed`` and ``kept`` for every document.

    ``sample_rows`` bounds the rows that the order of the rules is estimated on.
    """
    measures = measured(documents)
    conditions = rules()
    order = order_rules(measures.limit(sample_rows).where(~base_failed()), conditions)
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(conditions[name], False)
    return measures.withColumn("base_failed", base_failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        verdict.otherwise(True).alias("kept"),
    )
