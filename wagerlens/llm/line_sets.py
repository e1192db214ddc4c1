"""Lines as sets of word codes, as column expressions.

A word's code is its 64-bit hash, shifted right the further the more frequent the word
is.  Descending codes therefore run from rare to frequent words, in one order for the
whole corpus.  Any order gives right results; this one keeps groups of lines small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS = 1 << 18
COUNTED_PART = 16  # one document in so many is counted for the order of words
LONG_LINE = 80  # words from which on a signature has 256 bits
SIGNATURE = ["parity0", "parity1", "parity2", "parity3"]
#: Differing bits of two signatures; of two short or two long lines never more than their differing words.
DIFFERING = "(" + " + ".join(f"bit_count(later.{c} ^ earlier.{c})" for c in SIGNATURE) + ")"


def text_lines(documents: DataFrame, *others: str) -> DataFrame:
    """Every line of every text as ``doc_id, pos, line``, with a blank for each other white space."""
    text = F.col("text")
    for space in "\t\v\f\r":
        text = F.when(F.contains(text, F.lit(space)), F.replace(text, F.lit(space), F.lit(" "))).otherwise(text)
    return documents.select("doc_id", *others, F.posexplode(F.split(text, "\n")).alias("pos", "line"))


def _words() -> Column:
    return F.split(F.lower("line"), " ")


def count_words(documents: DataFrame) -> list[int]:
    """How often the words of each counter come in the texts."""
    words = text_lines(documents).select(F.explode(_words()).alias("word")).where("word != ''")
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).cast("int").alias("counter")).count().collect()
    found = {c["counter"]: c["count"] for c in counts}
    return [found.get(i, 0) for i in range(COUNTERS)]


def word_codes(counts: list[int]) -> Column:
    """The different words of ``line`` as codes, rarest first."""
    shifts = F.split(F.lit(",".join(str(min(1 + c.bit_length(), 20)) for c in counts)), ",").cast("array<int>")
    hashes = F.array_remove(F.transform(_words(), lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))
    shift = lambda h: F.get(shifts, h.bitwiseAND(COUNTERS - 1).cast("int"))
    codes = F.transform(hashes, lambda h: F.call_function("shiftrightunsigned", h, shift(h)))
    return F.array_distinct(F.sort_array(codes, asc=False))


def _parity(quarter: int | None = None) -> Column:
    """A bit for each of 64 kinds of words: whether the line has an odd number of them."""
    one = "1L" if quarter is None else f"cast((shiftright(code, 6) & 3) = {quarter} as bigint)"
    return F.expr(f"aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft({one}, cast(code & 63 as int)))")


def line_sets(lines: DataFrame, threshold: float, counts: list[int]) -> DataFrame:
    """Every line with a 128-bit key of its set, a parity signature and its rarest words.

    Lines that only an equal set can match have no such words.  The key of a line that
    another word in place of one would keep from matching is also made of the words themselves.
    """
    n = F.size("codes")
    length = F.when(n < threshold * (n + 1) - 1e-9, 0).otherwise(n - F.ceil(threshold * n - 1e-9).cast("int") + 1)
    spelled = F.xxhash64(F.array_sort(F.array_distinct(F.array_remove(_words(), ""))))
    short = n - 1 < threshold * (n + 1)
    return lines.withColumn("codes", word_codes(counts)).select(
        "doc_id", "pos", n.alias("n"),
        F.when(n < LONG_LINE, _parity()).otherwise(_parity(0)).alias("parity0"),
        *[F.when(n < LONG_LINE, F.lit(0).cast("long")).otherwise(_parity(i)).alias(f"parity{i}") for i in (1, 2, 3)],
        F.xxhash64("codes").alias("set_key"),
        F.when(short, spelled).otherwise(F.xxhash64(F.lit(1), "codes")).alias("set_key2"),
        F.slice("codes", F.lit(1), length).alias("prefix"),
    )


def may_match(threshold: float) -> str:
    """Whether the lines ``later`` and ``earlier`` pass the filters by length, place of the shared word and signature."""
    total = "(later.n + earlier.n)"
    overlap = f"ceil({threshold / (1 + threshold)}D * {total} - 1e-9D)"
    whole = " ^ ".join(f"later.{c} ^ earlier.{c}" for c in SIGNATURE)
    return (
        f"least(later.n, earlier.n) >= {threshold}D * greatest(later.n, earlier.n) - 1e-9D"
        f" AND bit_count({whole}) <= {total} - 2 * {overlap}"
        f" AND least(later.at, earlier.at) + least(later.n - later.at, earlier.n - earlier.at) >= {overlap}"
        f" AND (least(later.n, earlier.n) < {LONG_LINE} OR {DIFFERING} <= {total} - 2 * {overlap})"
    )
