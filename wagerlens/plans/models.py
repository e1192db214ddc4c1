"""Modelling jobs over the wallet features: behaviour segments and a
profitability classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.kmeans import kmeans
from wagerlens.plans.activity import activity_features, staged_distinct_trades
from wagerlens.plans.leaderboard import load_board
from wagerlens.plans.markets import load_market_info, market_tags
from wagerlens.plans.tags import feature_table, tag_features_frame, tag_sizes
from wagerlens.sources.tables import read_table
from wagerlens.storage import cut_lineage

LOG_FEATURES = [
    "n_trades", "n_markets", "active_days", "trades_per_active_day", "trades_per_market", "median_intertrade_s",
]
SEGMENTS = 8


def standardized(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns scaled to mean 0 and population standard deviation 1 over rows;
    constant columns become 0.  The statistics are one row, computed once."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out


def wallet_segments_kmeans(spark: SparkSession, root: str, k: int = SEGMENTS) -> DataFrame:
    """Eight behaviour segments of wallets by k-means over log-scaled, standardised
    activity features."""
    act = activity_features(staged_distinct_trades(spark, root))
    feats = act.select(
        "proxy_wallet",
        *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in LOG_FEATURES],
        F.col("pct_days_active").cast("double").alias("pct_days_active"),
    )
    cols = [*LOG_FEATURES, "pct_days_active"]
    # The features feed many passes (statistics, seeding, Lloyd rounds): store them once.
    feats = cut_lineage(feats)
    clustered, _ = kmeans(standardized(feats, cols), cols, k, "proxy_wallet")
    return clustered.select("proxy_wallet", F.col("cluster").cast("int").alias("cluster"), "distance")


MODEL_FEATURES = [
    "n_trades", "n_markets", "active_days", "trades_per_active_day", "median_intertrade_s",
    "pct_days_active", "trades_per_market", "n_tags", "tag_entropy", "tag_hhi",
]


def profitable_wallet_classifier(spark: SparkSession, root: str, test_share: float = 0.25) -> DataFrame:
    """Logistic regression predicting whether a wallet's leaderboard PnL is positive
    from its activity and tag features.  Wallets are split into train and test by a
    hash of the wallet, so the split is stable across runs; returns every labelled
    wallet with its split, label, predicted probability and prediction."""
    trades = staged_distinct_trades(spark, root)
    tags = market_tags(load_market_info(spark, root))
    features = feature_table(activity_features(trades), tag_features_frame(tag_sizes(trades, tags), "size"))
    board = load_board(spark, root)
    runs = read_table(spark, root, "leaderboard_pages").groupBy("run_id").agg(F.min("fetched_at").alias("began"))
    latest = board.join(runs, "run_id").groupBy("proxy_wallet").agg(F.max_by("pnl", F.struct("began", "run_id")).alias("board_pnl"))
    labelled = features.withColumn("proxy_wallet", F.lower("proxy_wallet")).join(latest, "proxy_wallet").where(
        F.col("board_pnl").isNotNull()
    )
    data = labelled.select(
        "proxy_wallet",
        (F.col("board_pnl") > 0).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES],
        F.when(F.pmod(F.hash("proxy_wallet"), F.lit(1000)) < int(test_share * 1000), "test").otherwise("train").alias("split"),
    )
    # Scaling and every optimiser iteration read the training rows: store them once.
    data = cut_lineage(data)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "proxy_wallet", "split", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
