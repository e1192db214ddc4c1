"""Markets that are traded by the same wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.similar_sets import most_similar_sets
from wagerlens.plans.activity import load_distinct_trades
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE


def market_similarity_top10(spark: SparkSession, root: str) -> DataFrame:
    """For each market, the ten markets whose traders overlap its own most, by Jaccard similarity."""
    traders = load_distinct_trades(spark, root).select(F.col("condition_id").alias("id"), F.col("proxy_wallet").alias("member"))
    return most_similar_sets(traders, 10).withColumnRenamed("id", "condition_id")


MARKET_SIMILARITY_TOP10_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, traders AS (SELECT DISTINCT condition_id, proxy_wallet FROM distinct_trades),
sizes AS (SELECT condition_id, count(*) AS n FROM traders GROUP BY 1),
shared AS (
  SELECT a.condition_id, b.condition_id AS other_id, count(*) AS shared
  FROM traders a JOIN traders b ON a.proxy_wallet = b.proxy_wallet AND a.condition_id <> b.condition_id GROUP BY 1, 2
), scored AS (
  SELECT s.*, s.shared / (a.n + b.n - s.shared) AS similarity
  FROM shared s JOIN sizes a ON a.condition_id = s.condition_id JOIN sizes b ON b.condition_id = s.other_id
)
SELECT condition_id, row_number() OVER (PARTITION BY condition_id ORDER BY similarity DESC, other_id) AS rank,
       other_id, shared, similarity
FROM scored QUALIFY rank <= 10
"""
