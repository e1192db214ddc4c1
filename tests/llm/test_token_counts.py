"""Token counts equal those of the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from wagerlens.llm.token_counts import count_tokens, load_vocabulary, merged_size

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(PATH)


def test_counts_equal_the_library(spark, vocabulary):
    rng = random.Random(5)
    pieces = [*"abc XYZ  \n\t'sé漢1٣²½🎉\x1c\x85\xa0", "<|endoftext|>", "the ", "'ll", " token", "http://"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(90))) for _ in range(800)]
    texts += [None, "", " ", "same", "same", "a" * 200_000, "word " * 60_000, "漢" * 5_000, " " * 9_999, "x" * 511 + "<|endoftext|>"]
    rows = [(i, t, len(t or ""), "n") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, n_tokens string")
    got = {r.doc_id: r for r in count_tokens(documents, vocabulary).collect()}
    library = Tokenizer.from_file(PATH)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(documents.limit(0), vocabulary).count() == 0


def test_lowest_rank_first_then_leftmost():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("aa", "a"): 3}
    assert merged_size("abc", ranks) == 2
    assert merged_size("aaa", ranks) == 1
    assert merged_size("", ranks) == 0


def test_other_kinds_of_vocabulary_are_rejected():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
