"""Conversations as budgeted training windows, and the way back.

Each turn is written as ``### role: text</turn>`` and a line feed.  Inside roles and
texts the characters that could form such marks are escaped, so the marks are
found exactly and every text is recovered as it was.

Each window repeats a leading system turn and the last turns before it, up to
``history`` tokens.  What these leave of ``budget`` is the stretch for new turns.  Windows
follow the prefix sums of the turns' tokens: a window takes the turns whose tokens lie in
one stretch, and a turn across the border of two stretches has a window of its own,
with less history where it needs the room.  So windows start and end at turns, and one
exceeds the budget only if its system turn and a single new turn do so by themselves.  The
loss mask covers the texts of assistant turns, except repeated ones, so each is
learned from once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window: ``conv_id, window, text, n_repeated, loss_spans``.

    ``loss_spans`` holds start and length, in code points, of the texts to learn.
    ``n_repeated`` counts the leading turns that an earlier window already had.
    Turns are ordered by ``turn``, then role and text; equal rows all count.  Null
    roles and texts are taken as empty.  Tokens are words, plus two for the marks.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", F.regexp_count("text", F.lit("\\S+")).cast("long") + 2)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("at", F.row_number().over(order)).withColumn(
        "end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("begin", F.col("end") - F.col("tokens"))
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    whole = Window.partitionBy("conv_id")
    placed = placed.withColumn("system", F.coalesce(F.sum(F.when(is_system, F.col("tokens"))).over(whole), F.lit(0)))
    size = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(1))
    first, last = F.floor(F.col("begin") / size), F.floor((F.col("end") - 1) / size)
    by_place = Window.partitionBy("conv_id").orderBy("begin")
    stretch = F.struct(first, last)
    placed = placed.withColumn("stretch", stretch)
    placed = placed.withColumn("starts", F.when(F.col("stretch") == F.lag("stretch").over(by_place), 0).otherwise(1))
    placed = placed.select(
        "*",
        F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, 0)).alias("window"),
        F.sum("starts").over(by_place.rangeBetween(1, history)).alias("later"),
        F.sum("starts").over(whole).alias("n_windows"),
    )
    repeats = F.when(is_system, F.col("n_windows") - F.col("window")).otherwise(F.coalesce("later", F.lit(0)))
    members = placed.select(
        "conv_id", "window", "at", "role", "text", "begin", "tokens", "system", is_system.alias("kept"), F.explode(F.sequence(F.lit(0), repeats.cast("int"))).alias("shift")
    )
    header = F.concat(F.lit("### "), escape(F.col("role")), F.lit(": "))
    windows = members.select(
        "conv_id", (F.col("window") + F.col("shift")).alias("window"),
        F.struct(
            "at", (F.col("shift") > 0).alias("repeated"), (F.col("role") == "assistant").alias("learned"),
            F.length(header).alias("header"), F.length(escape(F.col("text"))).alias("length"),
            F.concat(header, escape(F.col("text")), F.lit(END)).alias("line"), "begin", "tokens", "system", "kept",
        ).alias("turn"),
    ).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    new = F.filter("turns", lambda t: ~t["repeated"])
    room = budget - F.when(new[0]["kept"], 0).otherwise(new[0]["system"]) - _total(F.transform(new, lambda t: t["tokens"]))
    windows = windows.withColumn("oldest", new[0]["begin"] - room).withColumn(
        "turns", F.filter("turns", lambda t: ~t["repeated"] | t["kept"] | (t["begin"] >= F.col("oldest")))
    )
    sizes = F.transform("turns", lambda t: t["header"] + t["length"] + len(END))
    spans = F.transform("turns", lambda t, i: F.struct(
        (t["learned"] & ~t["repeated"]).alias("learned"),
        (_total(F.slice("sizes", F.lit(1), i)) + t["header"]).alias("start"), t["length"].alias("length"),
    ))
    return windows.withColumn("sizes", sizes).select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Windows with their new turns read back from the text: adds ``turns`` (role, text) and ``learned`` (texts)."""
    parts = F.split("text", "</turn>\n", -1)
    new = F.slice(parts, F.col("n_repeated") + 1, F.greatest(F.size(parts) - 1 - F.col("n_repeated"), F.lit(0)))
    turns = F.transform(new, lambda line: F.struct(
        unescape(F.substring_index(F.substr(line, F.lit(5)), ": ", 1)).alias("role"),
        unescape(F.substr(line, F.locate(": ", line) + 2)).alias("text"),
    ))
    learned = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.withColumn("turns", turns).withColumn("learned", learned)


def digests(windows: DataFrame) -> DataFrame:
    """One row per conversation with counts and SHA-256 digests of what its windows hold.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn in order,
    ``loss_sha256`` all text under the loss mask.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = read_turns(windows).select("conv_id", F.struct(
        "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("learned", "").alias("learned"), F.length("text").alias("chars"),
    ).alias("w"))
    joined = lambda field: F.array_join(F.transform("w", lambda w: w[field]), "")
    return each.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w")).select(
        "conv_id",
        _total(F.transform("w", lambda w: w["n"])).cast("long").alias("n_turns"),
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"),
        F.aggregate("w", F.lit(0).cast("long"), lambda total, w: total + w["chars"]).alias("formatted_chars"),
        F.size("w").cast("long").alias("n_windows"),
    )
