"""Language of a text from Bloom filters that hold all languages at once.

Each language has a set of byte 4-grams that are typical of it.  The sets are kept as
Bloom filters cut into bit slices: slot ``i`` of one table is a mask with a bit per
language.  Reading a gram's slots and taking their common bits gives all languages
that hold the gram.  A text's language is the one with the most such grams, after
the hits that its filter gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm import shingles
from wagerlens.llm.sampling import labelled_sample
from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

SLOT_BITS = 18
SEEDS = tuple(np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
UNKNOWN = "und"


@dataclass
class Filters:
    languages: list[str]
    tables: list[np.ndarray]  #: one table of 64-bit masks for every 64 languages
    by_chance: np.ndarray  #: per language, the share of foreign grams that its filter takes for its own


def grams(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """4-grams of a run of texts, punctuation read as spaces, and the text that each starts in."""
    joined = np.frombuffer(b" ".join(run) + b"    ", dtype=np.uint8)
    codes = np.where(shingles.PUNCTUATION[joined], np.uint8(32), joined).astype(np.uint32)
    packed = codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]
    return packed[: sum(len(x) + 1 for x in run)], np.cumsum([0] + [len(x) + 1 for x in run])[:-1]


def slots(packed: np.ndarray) -> list[np.ndarray]:
    mixed = packed ^ packed >> 15
    return [(mixed * seed) >> np.uint32(32 - SLOT_BITS) for seed in SEEDS]


def learn(sample: pd.DataFrame, least_share: float = 2e-6) -> Filters:
    """Filters from labelled texts: a gram is typical of the languages that use it at
    least half as often as the language that uses it most."""
    languages = sorted(sample["label"].unique())
    counted = []
    for language in languages:
        packed = [grams(run)[0] for _, run in shingles.chunks(sample["text"][sample["label"] == language])]
        values, counts = np.unique(np.concatenate(packed), return_counts=True)
        counted.append((values, counts / counts.sum()))
    every = np.unique(np.concatenate([v for v, _ in counted])) if counted else np.empty(0, np.uint32)
    most = np.zeros(len(every))
    for values, shares in counted:
        place = np.searchsorted(every, values)
        most[place] = np.maximum(most[place], shares)
    tables = [np.zeros(1 << SLOT_BITS, dtype=np.uint64) for _ in range(0, len(languages), 64)]
    by_chance = np.zeros(len(languages))
    for i, (values, shares) in enumerate(counted):
        typical = values[(shares >= 0.5 * most[np.searchsorted(every, values)]) & (shares >= least_share)]
        bit = np.uint64(1 << i % 64)
        for slot in slots(typical):
            tables[i // 64][slot] |= bit
        by_chance[i] = np.mean(tables[i // 64] & bit > 0) ** len(SEEDS)
    return Filters(languages, tables, by_chance)


def hits(run: list[bytes], filters: Filters) -> np.ndarray:
    """Per text and language, the share of grams held by the language, less those held by chance."""
    packed, starts = grams(run)
    places = slots(packed)
    sizes = np.diff(np.append(starts, len(packed)))
    found = np.empty((len(run), len(filters.languages)))
    for i, chance in enumerate(filters.by_chance):
        if i % 64 == 0:
            table = filters.tables[i // 64]
            masks = table[places[0]] & table[places[1]] & table[places[2]]
        held = np.add.reduceat((masks >> np.uint64(i % 64) & np.uint64(1)).astype(np.int32), starts)
        found[:, i] = np.maximum(held / sizes - chance, 0) / max(1 - chance, 1e-9)
    return found


def _predict(filters: Filters, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        names, scores = [], []
        for first, run in shingles.chunks(texts):
            found = hits(run, filters) if filters.languages else None
            for i in range(len(run)):
                text = texts[first + i]
                if found is None or text is None or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(np.argmax(found[i]))
                    names.append(filters.languages[best])
                    scores.append(float(found[i, best] / found[i].sum()) if found[i, best] > 0 else 0.0)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})


def fit(documents: DataFrame, rows: int = 500) -> Filters:
    """Learn from about ``rows`` documents per language, by the ``lang`` they carry."""
    return learn(labelled_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), rows))


def predict(documents: DataFrame, filters: Filters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; ``score`` is the share of the chosen
    language among the hits of all.  Texts without a letter and null texts are ``und``."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda batches: _predict(filters, batches), "doc_id bigint, lang_pred string, score double"
    )
