"""Distribution of every numeric column of the wallet features and the market dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wagerlens.operators.ranking import add_positions
from wagerlens.plans.activity import ACTIVITY_NUMERIC
from wagerlens.plans.markets import BUILD_MARKET_INFO_SQL, load_market_info
from wagerlens.plans.tags import TAG_NUMERIC, WALLET_FEATURE_TABLE_SQL, wallet_feature_table
from wagerlens.sources.markets import MARKET_FIELDS

QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of a numeric type, found by type; text that holds digits, booleans and times are not numeric."""
    return [field.name for field in df.schema if isinstance(field.dataType, NumericType)]


def describe_numeric(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count, mean, range and exact quartiles of each numeric column of several tables.

    ``tables`` maps a name to a table and its id column, which spreads equal values over tasks.  Null and NaN
    are missing.  Quantiles lie between neighbouring values, in proportion.  A column without values
    is listed with ``n`` 0."""
    spark = next(iter(tables.values()))[0].sparkSession
    long, listed = [], []
    for source, (table, key) in tables.items():
        names = numeric_columns(table)
        listed += [(source, name) for name in names]
        doubles = table.select(F.col(key).alias("_id"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in names])
        if names:
            long.append(doubles.unpivot(["_id"], names, "feature", "value").withColumn("source", F.lit(source)))
    keys = ["source", "feature"]
    placed = add_positions(reduce(DataFrame.unionByName, long), keys, [F.asc_nulls_last("value"), "_id"])
    sums = placed.groupBy(*keys).agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    # Only the neighbours of each quantile's place are kept.
    near = placed.join(F.broadcast(sums.select(*keys, "n")), keys)
    parts = []
    for name, q in QUANTILES.items():
        place = q * (F.col("n") - 1)
        lower, upper = (F.max(F.when(F.col("position") == end, F.col("value"))) for end in (F.floor(place), F.ceil(place)))
        parts.append((lower + (upper - lower) * F.max(place - F.floor(place))).alias(name))
    quartiles = near.where(F.col("position") < F.col("n")).groupBy(*keys).agg(*parts)
    found = spark.createDataFrame(listed, "source string, feature string").join(sums, keys, "left").join(quartiles, keys, "left")
    return found.select(
        *keys, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_missing", F.lit(0)).alias("n_missing"), "mean", "min", *QUANTILES, "max"
    )


def describe_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of every numeric wallet feature and market field, so that a new column is covered without naming it."""
    return describe_numeric({
        "wallet": (wallet_feature_table(spark, root), "proxy_wallet"), "market": (load_market_info(spark, root), "condition_id"),
    })


_MEASURED = [("wallet", c) for c in (*ACTIVITY_NUMERIC, *TAG_NUMERIC)] + [("market", c) for c, kind in MARKET_FIELDS if kind == "double"]

DESCRIBE_NUMERIC_COLUMNS_SQL = f"""
WITH wallet AS ({WALLET_FEATURE_TABLE_SQL}), market AS ({BUILD_MARKET_INFO_SQL}), long AS (
  {" UNION ALL ".join(f'''SELECT '{t}' AS source, '{c}' AS feature, CASE WHEN NOT isnan("{c}"::DOUBLE) THEN "{c}"::DOUBLE END AS x FROM {t}''' for t, c in _MEASURED)}
)
SELECT source, feature, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM long GROUP BY 1, 2
"""
