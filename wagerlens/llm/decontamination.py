"""Benchmark items that occur in documents, also with edits.

Documents are searched in windows of each item's size.  An item allows edits in a
given part of its bytes.  Cut into more pieces than it allows edits, of eight bytes at
most, it keeps all pieces but one per edit, so only windows that hold enough of the
pieces near their places can match.
Those windows and the items are embedded by random walks (CGK): a walk copies the
byte it stands on and then stays or steps ahead, as a random table says for that
time and byte.  Walks over similar texts fall back into step after an edit, so few
edits leave most of the copies equal.  Sampling a few positions of the embedding
gives a hash under which similar texts collide; walks and samples are repeated until
the target recall is reached.  Colliding windows are verified by their exact edit
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm import shingles
from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

PIECE = 8
BLOCK_BYTES = 4 << 20
WALKS, SAMPLES, POSITIONS = 8, 24, 3
BITMAP_BITS = 22
WINDOWS_AT_ONCE = 4096
HITS_AT_ONCE = 1 << 22
AS_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
GAP = bytes(PIECE)


def folded(text: str | None) -> bytes:
    """Lower-cased UTF-8 with every ASCII white space as a space."""
    return shingles.lowered(text).encode("utf-8", "surrogatepass").translate(AS_SPACES)


def packed(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    two = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-4] << np.uint64(32) | four[4:]


class Items:
    """A block of benchmark items and the places of their pieces.

    Pieces are as long as an item's allowed edits leave room for.  An item without
    edits has one more, its last bytes, so its pieces prove a match.
    """

    def __init__(self, ids: list[int], texts: list[str | None], edits: float) -> None:
        kept = [(i, data) for i, data in zip(ids, map(folded, texts)) if data]
        self.ids = np.array([i for i, _ in kept], dtype=np.int64)
        self.texts = [t for _, t in kept]
        self.size = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.minimum((edits * self.size).astype(np.int64), self.size - 1)
        widths = np.minimum(PIECE, self.size // (self.edits + 1))
        self.needed = self.size // widths - self.edits + (self.edits == 0)
        self.pieces = [Pieces(self, int(width), np.flatnonzero(widths == width)) for width in np.unique(widths)]


class Pieces:
    """Pieces of one width, sorted by their bytes and then by their item."""

    def __init__(self, items: Items, width: int, members: np.ndarray) -> None:
        self.width, self.members = width, members
        places = [
            (o, a)
            for o, i in enumerate(members)
            for a in [*range(0, items.size[i] - width + 1, width), *([items.size[i] - width] if not items.edits[i] else [])]
        ]
        owner, at = np.array(places, dtype=np.int64).T
        codes = np.array([int.from_bytes(items.texts[members[o]][a : a + width], "big") for o, a in places], dtype=np.uint64)
        order = np.lexsort((owner, codes))
        self.at = at[order]
        self.codes, row = np.unique(codes[order], return_inverse=True)
        self.keys = row * len(members) + owner[order]
        self.bitmap = np.zeros(1 << BITMAP_BITS, dtype=bool)
        self.bitmap[_slot(self.codes)] = True

    def hits(self, data: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, place in ``data`` and place in the item of every piece found, all of an item at once."""
        codes = packed(data) >> np.uint64(64 - 8 * self.width)
        places = np.flatnonzero(self.bitmap[_slot(codes)])
        places = places[places + self.width <= ends[np.searchsorted(begins, places, side="right") - 1]]
        row = np.minimum(np.searchsorted(self.codes, codes[places]), len(self.codes) - 1)
        exact = self.codes[row] == codes[places]
        places, row = places[exact], row[exact]
        n = len(self.members)
        between = lambda low, high: np.searchsorted(self.keys, (row * n + low, row * n + high))
        first, last = between(0, n)
        parts = min(n, int((last - first).sum()) // HITS_AT_ONCE + 1)
        for part in range(parts):
            first, last = between(n * part // parts, n * (part + 1) // parts)
            count = last - first
            piece = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            yield self.members[self.keys[piece] % n], np.repeat(places, count), self.at[piece]


def _slot(codes: np.ndarray) -> np.ndarray:
    return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITMAP_BITS)


def candidate_windows(data: np.ndarray, begins: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Item and start of every window that holds enough pieces of the item near their places.

    A window starts in the text that holds the pieces, of those that begin at ``begins``:
    at its first byte if the item lacks some of its own.  An item without edits has only
    its first window in a text.
    """
    ends = begins[1:] - PIECE
    for pieces in items.pieces:
        for item, place, at in pieces.hits(data, ends, begins):
            start = place - at
            begin = begins[np.searchsorted(begins, place, side="right") - 1]
            allowed = start >= begin - items.edits[item]
            item, start = item[allowed], np.maximum(start, begin)[allowed]
            order = np.lexsort((start, item))
            item, start = item[order], start[order]
            last = np.arange(len(item)) + items.needed[item] - 1
            inside = last < len(item)
            last = np.minimum(last, len(item) - 1)
            enough = inside & (item[last] == item) & (start[last] - start <= items.edits[item])
            middle = start[np.minimum(np.arange(len(item)) + items.needed[item] // 2, len(item) - 1)]
            item, start = item[enough], middle[enough]
            item, start = np.unique(np.stack([item, start]), axis=1)
            text = np.searchsorted(begins, start, side="right")
            again = (items.edits[item] == 0) & (np.diff(item, prepend=-1) == 0) & (np.diff(text, prepend=-1) == 0)
            yield item[~again], start[~again]


def cut_out(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``data[start : start + size]`` for every window, one row each, filled up with zeros."""
    place = start[:, None] + np.arange(size.max() + 1)
    inside = (np.arange(size.max() + 1) < size[:, None]) & (place >= 0) & (place < len(data))
    return np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8)


class Embedding:
    """Random walks over byte strings, all strings side by side."""

    def __init__(self, longest: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (2 * longest, 256), dtype=np.int64)
        self.moves[:, 0] = 0  # a walk rests at the end of its string
        self.samples = rng.random((SAMPLES, POSITIONS))

    def hashes(self, rows: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sampled bytes of the walks over the rows of ``cut_out``, as one number per sample."""
        flat, at = rows.ravel(), np.arange(len(rows)) * rows.shape[1]
        copies = np.zeros((2 * int(size.max()), len(rows)), dtype=np.uint8)
        for t, moves in enumerate(self.moves[: len(copies)]):
            copies[t] = flat[at]
            at += moves[copies[t]]
        taken = (self.samples[:, :, None] * 2 * size).astype(np.int64)
        picked = copies[taken, np.arange(len(rows))]
        return reduce(lambda a, b: a * 256 + b, picked.astype(np.int64).transpose(1, 0, 2))


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Least edit distance between the item and any part of the text (bit-parallel dynamic programme)."""
    if item in text:
        return 0
    size = len(item)
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    plus, minus, score = full, 0, size
    best = size
    for byte in text:
        equal = where.get(byte, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return best


def _search(items: Items, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    walks = [Embedding(int(items.size.max()), seed) for seed in range(WALKS)]
    known: dict[int, np.ndarray] = {}

    def embedded(rows: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.concatenate([walk.hashes(rows, size) for walk in walks])

    def alike(rows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Windows that collide with their item in some sample of some walk."""
        new = [i for i in np.unique(item) if i not in known]
        if new:
            data = np.frombuffer(b"".join(items.texts[i] for i in new), dtype=np.uint8)
            size = items.size[new]
            known.update(zip(new, embedded(cut_out(data, np.cumsum(size) - size, size), size).T))
        target = np.stack([known[i] for i in item], axis=1)
        return (embedded(rows, items.size[item]) == target).any(axis=0)

    def windows_of(batch: pd.DataFrame, texts: dict[int, bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Bytes, item, start and document of the batch's windows; ``texts`` takes the documents that have one."""
        for first, run in shingles.chunks(batch["text"]):
            run = [x.translate(AS_SPACES) for x in run]
            data = np.frombuffer(GAP.join(run) + GAP, dtype=np.uint8)
            begins = np.cumsum([0] + [len(x) + PIECE for x in run])
            for item, start in candidate_windows(data, begins, items):
                owner = np.clip(np.searchsorted(begins, start, side="right") - 1, 0, len(run) - 1)
                texts |= {first + doc: run[doc] for doc in np.unique(owner)}
                for low in range(0, len(item), WINDOWS_AT_ONCE):
                    part = slice(low, low + WINDOWS_AT_ONCE)
                    rows = np.zeros((len(item[part]), int(items.size.max()) + 1), dtype=np.uint8)
                    found = cut_out(data, start[part], items.size[item[part]])
                    rows[:, : found.shape[1]] = found
                    yield rows, item[part], (start - begins[owner])[part], first + owner[part]

    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts: dict[int, bytes] = {}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        covered: dict[tuple[int, int], int] = {}
        for rows, item, at, doc in _regrouped(windows_of(batch, texts)):
            close = alike(rows, item)
            for i, place, d in zip(item[close], at[close], doc[close]):
                slack = int(items.edits[i])
                before = best.get((d, i), (slack + 1, 0))[0]
                if before and place > covered.get((d, i), place - 1):  # starts ascend within a text and item
                    covered[d, i] = place + slack
                    area = texts[d][max(0, place - slack) : max(0, place + int(items.size[i]) + 2 * slack)]
                    edits = edit_distance_within(items.texts[i], area)
                    if edits < before:
                        best[d, i] = edits, len(texts[d][: max(0, place)].decode("utf-8", "ignore"))
        rows = [(ids[d], items.ids[i], edits, at) for (d, i), (edits, at) in best.items()]
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start"])


def _regrouped(windows: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows of many runs in groups of about ``WINDOWS_AT_ONCE``, as a walk's cost is in its steps."""
    group: list[tuple[np.ndarray, ...]] = []
    for part in windows:
        group.append(part)
        if sum(len(p[0]) for p in group) >= WINDOWS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*group)))
            group = []
    if group:
        yield tuple(map(np.concatenate, zip(*group)))


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Benchmark items in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_items(documents: DataFrame, benchmark: DataFrame, edits: float = 0.1) -> DataFrame:
    """Rows ``doc_id, item_id, edits, start`` for every item that occurs in a document.

    ``edits`` is the part of an item's bytes that may be inserted, deleted or changed.
    Case and the kind of white space do not count.  ``start`` is in code points, near
    the place for edited items.  Null texts hold nothing, and null or empty items are
    nowhere.  Items may be as short as one character, also inside a word.  All items are held against all documents, in blocks that
    fit a task.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id bigint, item_id bigint, edits int, start bigint"
    found = []
    for ids, texts in _blocks(benchmark):
        items = Items(ids, texts, edits)
        if len(items.ids):
            found.append(documents.mapInPandas(lambda batches, items=items: _search(items, batches), schema))
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)
