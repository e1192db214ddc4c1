"""Secrets in documents, found through an index of trigrams.

From each rule's regular expression comes a Boolean query over trigrams that any
match must hold.  Documents are indexed in blocks: a block has, for each trigram
that some query names, the documents that hold it.  Intersecting and joining these
postings gives a rule's candidates, and only they are searched with the
expression.  A rule whose matches need no certain trigram searches all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.shipping import ship_by_value

try:  # the parser of the standard library's expressions
    from re import _constants as sre, _parser as sre_parser
except ImportError:
    import sre_constants as sre
    import sre_parse as sre_parser

ship_by_value(__name__)

ANY_CASE = re.ASCII | re.IGNORECASE
#: Per kind: expression, flags, group that holds the secret, and its least length.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ANY_CASE, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", re.ASCII, 0, 18),
    "hex": (r"[0-9a-f]+", re.ASCII, 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", re.ASCII, 0, 0),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", re.ASCII, 0, 0),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", re.ASCII, 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", re.ASCII, 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
EXPANDED = 64


def _alternatives(parsed) -> list[list[str | None]]:
    """Ways to match, each a list of literal pieces; ``None`` stands for unknown text between them."""
    ways: list[list[str | None]] = [[""]]

    def extend(options: list[list[str | None]]) -> None:
        nonlocal ways
        if len(ways) * len(options) > EXPANDED:
            options = [["", None, ""]]
        ways = [[*w[:-1], w[-1] + o[0], *o[1:]] for w in ways for o in options]

    for op, value in parsed:
        if op is sre.LITERAL:
            extend([[chr(value)]])
        elif op is sre.BRANCH:
            extend([way for branch in value[1] for way in _alternatives(branch)])
        elif op is sre.SUBPATTERN:
            extend(_alternatives(value[3]))
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in value):
            extend([[chr(code)] for _, code in value])
        elif op is sre.MAX_REPEAT and value[1] == 1:
            extend([[""], *_alternatives(value[2])])
        elif op is sre.MAX_REPEAT and value[0] > 0:
            once = _alternatives(value[2])
            extend([[*way, None, ""] for way in once])
        elif op is not sre.AT:
            extend([["", None, ""]])
    return ways


def trigram_query(expression: str) -> list[set[bytes]] | None:
    """Alternatives of lower-case trigrams, one of which every match holds in full; ``None`` if there is no such query."""
    query = []
    for way in _alternatives(sre_parser.parse(expression)):
        pieces = [p.lower().encode() for p in way if p]
        grams = {p[i : i + 3] for p in pieces for i in range(len(p) - 2)}
        if not grams:
            return None
        if grams not in query:
            query.append(grams)
    return query


def _code(gram: bytes) -> int:
    return gram[0] << 16 | gram[1] << 8 | gram[2]


def postings(texts: list[str], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram code the texts of the block that hold it, in order."""
    size, owners, grams = 0, [], []
    is_wanted = np.zeros(1 << 24, dtype=bool)
    is_wanted[wanted] = True
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else data[:0]
        held = np.unique(codes[is_wanted[codes]])
        grams.append(held)
        owners.append(np.full(len(held), i))
    grams, owners = np.concatenate(grams or [[]]), np.concatenate(owners or [[]])
    return {int(code): owners[grams == code] for code in wanted}


def find_spans(text: str, kind: str) -> list[tuple[int, int]]:
    """Spans of one kind, leftmost first and without overlaps; the end is exclusive."""
    expression, flags, group, least = RULES[kind]
    return [m.span() for m in re.finditer(expression, text, flags) if len(m[group]) >= least]


def _hex_spans(text: str) -> list[tuple[int, int]]:
    """As ``find_spans`` for hexadecimal runs: asking for the length at once skips the short runs."""
    return [m.span() for m in re.finditer(r"[0-9a-f]{16,}", text)]


def scan_block(texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Spans ``(start, rank of kind, kind:start:end)`` of every text of a block, in order."""
    queries = {kind: trigram_query(rule[0]) for kind, rule in RULES.items()}
    wanted = np.array(sorted({_code(g) for q in queries.values() if q for grams in q for g in grams}), dtype=np.int64)
    index = postings(texts, wanted)
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for rank, (kind, query) in enumerate(queries.items()):
        if query is None:
            candidates = range(len(texts))
        else:
            hits: set[int] = set()
            for grams in query:
                lists = sorted((index[_code(g)] for g in grams), key=len)
                both = lists[0]
                for other in lists[1:]:
                    both = np.intersect1d(both, other, assume_unique=True)
                hits.update(int(i) for i in both)
            candidates = sorted(hits)
        search = _hex_spans if kind == "hex" else lambda text, kind=kind: find_spans(text, kind)
        for i in candidates:
            found[i] += [(start, rank, f"{kind}:{start}:{end}") for start, end in search(texts[i])]
    return [sorted(spans) for spans in found]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            block = batch.iloc[at : at + 1000]
            found = scan_block([text or "" for text in block["text"]])
            kinds = list(RULES)
            of = lambda spans, names: [label for _, rank, label in spans if kinds[rank] in names]
            yield pd.DataFrame({
                "doc_id": block["doc_id"].to_numpy(),
                **{f"n_{kind}": [len(of(spans, (kind,))) for spans in found] for kind in BASE_KINDS},
                "base": [",".join(of(spans, BASE_KINDS)) for spans in found],
                "spans": [",".join(of(spans, kinds)) for spans in found],
            })


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts of the base kinds, ``base`` and ``spans``.

    Spans are ``kind:start:end`` in code points, by start and then in the order of
    ``RULES``, joined by commas; ``base`` has those of the base kinds.  A null text
    has no spans.
    """
    schema = "doc_id bigint, " + ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS) + ", base string, spans string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(_scan, schema)


def with_digest(found: DataFrame) -> DataFrame:
    """The scan's result with ``base`` as its SHA-256 digest."""
    return found.select("doc_id", *(f"n_{kind}" for kind in BASE_KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
