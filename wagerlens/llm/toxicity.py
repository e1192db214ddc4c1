"""Toxic spans by a linear-chain conditional random field.

The two states of the chain are clean and toxic.  A word's features are its hash and
those of its first 4, 5 and 6 bytes, so inflected forms that were never seen are
known by their stem.  Forward and backward passes give each word's marginal
probability of being toxic; a document's score is the highest of them, and the
offending offsets are the words above the threshold.  Chains end with the line.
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

PREFIXES = (4, 5, 6)
FEATURE_BITS = 22
THRESHOLD = 0.3


@dataclass
class Chain:
    weights: np.ndarray  #: per feature, the log odds it adds to the toxic state
    steps: np.ndarray  #: log weight of going from one state to another


def tokens(run: list[bytes], powers: shingles.Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all words, their byte offsets, first word per text, and first word per line."""
    features, starts, bounds = shingles.word_hashes(run, powers, shingles.PUNCTUATION, PREFIXES)
    joined = np.frombuffer(b"\n".join(run) + b"\n", dtype=np.uint8)
    lines = np.unique(np.searchsorted(starts, np.flatnonzero(joined == 10)))
    lines = np.unique(np.concatenate(([0], lines)))
    return (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), starts, bounds, lines[lines < len(starts)]


class Passes:
    """Forward and backward odds of the toxic state, all chains of a run side by side."""

    def __init__(self, lines: np.ndarray, size: int) -> None:
        lengths = np.diff(np.append(lines, size))
        order = np.argsort(-lengths, kind="stable")
        self.first, self.length = lines[order], lengths[order]
        self.active = np.searchsorted(-self.length, -np.arange(self.length.max(initial=0)), side="left")

    def run(self, emission: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds before each word's own emission from the left, its emission odds, and odds from the right."""
        (a, b), (c, d) = np.exp(steps)
        own = np.exp(np.clip(emission, -30, 30))
        left, right = np.ones_like(own), np.ones_like(own)
        for t, n in enumerate(self.active[1:], 1):
            at = self.first[:n] + t
            odds = left[at - 1] * own[at - 1]
            left[at] = (b + odds * d) / (a + odds * c)
        for t in range(len(self.active) - 2, -1, -1):
            at = self.first[: self.active[t + 1]] + t
            odds = right[at + 1] * own[at + 1]
            right[at] = (c + odds * d) / (a + odds * b)
        return left, own, right


def marginals(emission: np.ndarray, lines: np.ndarray, steps: np.ndarray) -> np.ndarray:
    left, own, right = Passes(lines, len(emission)).run(emission, steps)
    odds = left * own * right
    return odds / (1 + odds)


def label_tokens(features: np.ndarray, owner: np.ndarray, toxic: np.ndarray, least_part: float = 0.005) -> np.ndarray:
    """Mark the words that make documents toxic, given only which documents are.

    Features are taken greedily: each time the one found in the most toxic documents
    that are still unexplained, among those hardly ever found in clean documents, until
    it explains less than ``least_part`` of the toxic documents, or fewer than three.
    """
    n_features = int(features.max(initial=0)) + 1
    pairs = np.unique(owner[None, :] * n_features + features.astype(np.int64) if features.size else np.empty(0, np.int64))
    doc, feature = pairs // n_features, pairs % n_features
    bad = toxic[doc]
    n_bad, n_clean = np.bincount(feature[bad], minlength=n_features), np.bincount(feature[~bad], minlength=n_features)
    rate = lambda n, total: n / max(total, 1)
    telling = rate(n_clean, (~toxic).sum()) <= 0.02 * rate(n_bad, toxic.sum())
    use = bad & telling[feature]
    doc, feature = doc[use], feature[use]
    chosen = np.zeros(n_features, dtype=bool)
    while len(feature):
        counts = np.bincount(feature, minlength=n_features)
        best = int(counts.argmax())
        if counts[best] < max(3, least_part * toxic.sum()):
            break
        chosen[best] = True
        explained = np.unique(doc[feature == best])
        keep = ~np.isin(doc, explained)
        doc, feature = doc[keep], feature[keep]
    return chosen[features].any(axis=0) & toxic[owner]


def learn(sample: pd.DataFrame, rounds: int = 10, rate: float = 1.0) -> Chain:
    """Fit the chain on texts with a 0/1 label by maximum likelihood of the marked words."""
    powers = shingles.Powers()
    parts, labels = [], sample["label"].to_numpy(dtype=bool)
    size = 0
    for first, run in shingles.chunks(sample["text"]):
        features, _, bounds, lines = tokens(run, powers)
        owner = np.repeat(np.arange(first, first + len(run)), np.diff(bounds))
        parts.append((features, owner, lines + size))
        size += features.shape[1]
    bias, steps = -6.0, np.zeros((2, 2))
    table = np.full(1 << FEATURE_BITS, bias / (1 + len(PREFIXES)), dtype=np.float32)
    if not size:
        return Chain(table, steps)
    seen_features, features = np.unique(np.concatenate([p[0] for p in parts], axis=1), return_inverse=True)
    features = features.reshape(1 + len(PREFIXES), size).astype(np.int32)
    weights = np.zeros(len(seen_features))
    owner, lines = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
    truth = label_tokens(features, owner, labels).astype(float)
    passes = Passes(lines, size)
    inner = np.ones(size, dtype=bool)
    inner[lines] = False
    inner = np.flatnonzero(inner)
    pushed, pushed_steps = np.full_like(weights, 1e-6), np.full((2, 2), 1e-6)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inner - 1].astype(int), truth[inner].astype(int)), 1)
    for _ in range(rounds):
        left, own, right = passes.run(weights[features].sum(axis=0) + bias, steps)
        odds = left * own * right
        error = truth - odds / (1 + odds)
        gradient = sum(np.bincount(row, error, minlength=len(weights)) for row in features) - 0.01 * weights
        before, after = (left * own)[inner - 1], (own * right)[inner]
        joint = np.exp(steps)[:, :, None] * np.stack([np.stack([np.ones_like(after), after]), np.stack([before, before * after])])
        change = (seen - (joint / joint.sum(axis=(0, 1))).sum(axis=2)) / len(labels) - 0.01 * steps
        pushed += gradient**2
        pushed_steps += change**2
        weights += rate * gradient / np.sqrt(pushed)
        steps += 0.1 * change / np.sqrt(pushed_steps)
    table[seen_features] += weights
    return Chain(table, steps)


def _tag(chain: Chain, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = shingles.Powers()
    for batch in batches:
        scores, spans = np.zeros(len(batch)), [""] * len(batch)
        for first, run in shingles.chunks(batch["text"]):
            features, starts, bounds, lines = tokens(run, powers)
            if not len(starts):
                continue
            chance = marginals(chain.weights[features].sum(axis=0), lines, chain.steps)
            filled = np.flatnonzero(np.diff(bounds))
            scores[first + filled] = np.maximum.reduceat(chance, bounds[filled])
            begins = np.cumsum([0] + [len(x) + 1 for x in run])
            for i in np.flatnonzero(scores[first : first + len(run)] >= THRESHOLD):
                data, words = run[i], np.arange(bounds[i], bounds[i + 1])
                found = []
                for w in words[chance[words] >= THRESHOLD]:
                    at = int(starts[w] - begins[i])
                    end = at
                    while end < len(data) and not shingles.PUNCTUATION[data[end]]:
                        end += 1
                    start = len(data[:at].decode("utf-8", "surrogatepass"))
                    found.append(f"{start}:{start + len(data[at:end].decode('utf-8', 'surrogatepass'))}")
                spans[first + i] = ",".join(found)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "spans": spans})


def fit(documents: DataFrame, labels: DataFrame, rows: int = 1000) -> Chain:
    """Learn from about ``rows`` toxic and as many clean documents; ``labels`` has ``doc_id`` and ``toxic``."""
    return learn(labelled_sample(documents, labels.select("doc_id", F.col("toxic").alias("label")), rows))


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id, score, spans`` for every document; ``spans`` lists ``start:end`` of toxic words in
    code points.  Empty and null texts score 0."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda batches: _tag(chain, batches), "doc_id bigint, score double, spans string"
    )
