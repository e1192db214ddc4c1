"""Token counts of texts by byte-pair merging.

A word starts as its UTF-8 bytes.  The adjacent pair with the lowest rank, the leftmost among
equals, is merged again and again; a heap holds the ranked pairs and a linked list the
neighbours, so a word of n bytes takes n log n steps however long it is.  The count is the
number of bytes less the number of merges: no token ids are looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.shipping import ship_by_value

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sizes of short words are remembered within a task, up to this many words.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64


class Vocabulary(NamedTuple):
    """Rank of each mergeable pair, whose symbols have one character per byte, and the special strings."""

    ranks: dict[tuple[str, str], int]
    special: list[str]


def byte_symbols() -> dict[str, int]:
    """Characters that stand for bytes in vocabulary files: printable bytes as in Latin-1, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    ``path`` is read by the process that plans the job; tasks get the merges, whose number
    the vocabulary bounds.  Other kinds of vocabulary raise ValueError.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, cut = stored["model"], stored.get("pre_tokenizer") or {}
    plain = not (stored.get("normalizer") or cut.get("add_prefix_space") or model.get("end_of_word_suffix"))
    if not (plain and model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)):
        raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
    to_byte = str.maketrans({symbol: chr(b) for symbol, b in byte_symbols().items()})
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    ranks = {(a.translate(to_byte), b.translate(to_byte)): rank for rank, (a, b) in enumerate(pairs)}
    return Vocabulary(ranks, [token["content"] for token in stored.get("added_tokens", [])])


def merged_size(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair of ``symbols`` has a rank any more."""
    end = len(symbols)
    parts: list[str | None] = list(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left = end
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j == end or ranks.get((parts[i], parts[j])) != rank:
            continue  # one of the two was merged with another neighbour meanwhile
        parts[i] += parts[j]
        parts[j] = None
        left -= 1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < end and (parts[a], parts[b]) in ranks:
                heapq.heappush(heap, (ranks[parts[a], parts[b]], a))
    return left


class WordSizes(dict):
    """Tokens of each word, computed when a word is first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        size = merged_size(word.encode().decode("latin-1"), self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = size
        return size


def count_batches(texts: Iterator[pd.Series], vocabulary: Vocabulary) -> Iterator[pd.Series]:
    """Tokens of each text; a special string inside a text is one token and separates words."""
    words, sizes = regex.compile(WORDS), WordSizes(vocabulary.ranks)
    longest_first = sorted(vocabulary.special, key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")

    def count(text: str | None) -> int:
        parts = special.split(text or "")
        return len(parts) - 1 + sum(sizes[word] for part in parts for word in words.findall(part))

    for batch in texts:
        yield pd.Series([count(text) for text in batch], dtype="int64")


ship_by_value(__name__)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``over_limit`` tells whether a text has more than ``limit`` tokens.  Null and empty texts
    have 0 bytes and 0 tokens.  Repeated rows are counted each; other columns of
    ``documents`` are not read.  Nothing is shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return count_batches(texts, shared.value)

    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counts("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
