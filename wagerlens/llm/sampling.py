"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Every fourth document by the CRC-32 of its id, kept from all training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """About ``rows`` texts per label, spread by a hash of the id: columns ``text, label``.

    ``labels`` has ``doc_id`` and ``label``.  Held-out documents, null labels and null
    texts are left out.
    """
    usable = labels.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "label").distinct()
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "label": []})
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    limit = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, rows / n))))
    chosen = usable.where(share < limit[F.col("label")])
    found = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["text", "label"]]
