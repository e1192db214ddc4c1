"""Enrich job: the market dimension and the jobs built directly on it.

The market dimension has one row per traded market: the 34 market fields
from its latest lookup, its first event's category and subcategory, and up
to six leading tag labels.  Unknown markets keep their id and are flagged
``_missing``.  Lookups are a dimension (their size follows the number of
markets, not of trades), so the joins here are left to adaptive execution,
which broadcasts them when small and falls back to sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, first_market_object, json_bool, json_double, notional
from wagerlens.plans.activity import load_distinct_trades
from wagerlens.plans.sqlparts import (
    DISTINCT_TRADES_CTE,
    MARKET_FIELD_LIST,
    MARKET_INFO_CTE,
    SCAN_EVENTS_CTE,
    SCAN_MARKETS_CTE,
    sql_record,
)
from wagerlens.sources import read_table
from wagerlens.sources.tables import read_responses
from wagerlens.sources.markets import (
    MARKET_FIELD_NAMES,
    first_event_id,
    latest_market_responses,
    leading_tags,
    market_fields,
    scan_market_events as parse_market_events,
    scan_markets as parse_markets,
)
from wagerlens.storage import table_path, write_table

TAG_COLUMNS = [f"tag_{i}" for i in range(1, 7)]


def market_info_frame(
    trades: DataFrame,
    market_responses: DataFrame,
    event_responses: DataFrame,
    first_n_tags: int = 6,
) -> DataFrame:
    """One row per distinct non-null traded condition_id (see module doc)."""
    ids = trades.select("condition_id").where(F.col("condition_id").isNotNull()).distinct()
    latest = latest_market_responses(market_responses).select("condition_id", "record")
    markets = ids.join(latest, "condition_id", "left").select(
        "condition_id",
        F.col("record").isNull().alias("_missing"),
        *market_fields(F.col("record")),
        first_event_id(F.col("record")).alias("_event_id"),
    )
    events = parse_market_events(event_responses).select(
        F.col("event_id").alias("_event_id"),
        F.col("category").alias("event_category"),
        F.col("subcategory").alias("event_subcategory"),
        leading_tags(F.col("labels"), first_n_tags).alias("_tags"),
    )
    joined = markets.join(events, "_event_id", "left")
    return joined.select(
        "condition_id", "_missing", *MARKET_FIELD_NAMES, "event_category", "event_subcategory",
        *[F.get(F.col("_tags"), i).alias(f"tag_{i + 1}") for i in range(6)],
    )


def load_market_info(spark: SparkSession, root: str) -> DataFrame:
    return market_info_frame(
        read_table(spark, root, "trades"),
        read_responses(spark, root, "market_responses"),
        read_responses(spark, root, "event_responses"),
    )


def market_tags(market_info: DataFrame) -> DataFrame:
    """Distinct (condition_id, tag) pairs of the dimension's tag columns; empty labels dropped."""
    tags = market_info.select(
        "condition_id", F.explode(F.array(*[F.col(c) for c in market_info.columns if c.startswith("tag_")])).alias("tag")
    )
    return tags.where(F.col("tag").isNotNull() & (F.length("tag") > 0)).distinct()


def build_market_info(spark: SparkSession, root: str) -> DataFrame:
    """Build the market dimension and write it as the ``market_info`` table, replacing
    the previous output; returns the stored table."""
    return write_table(load_market_info(spark, root), table_path(spark, root, "market_info"))


def scan_markets(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable market record per condition id, typed, with its first event id."""
    return parse_markets(read_responses(spark, root, "market_responses"))


def scan_market_events(spark: SparkSession, root: str) -> DataFrame:
    """Event lookups parsed into category, subcategory and tag labels."""
    return parse_market_events(read_responses(spark, root, "event_responses"))


def market_tags_long(spark: SparkSession, root: str) -> DataFrame:
    """Distinct market and tag pairs of the market dimension."""
    return market_tags(load_market_info(spark, root))


def enrich_trades(trades: DataFrame, market_info: DataFrame) -> DataFrame:
    """Distinct trades with their market's event category, subcategory and tag list."""
    dim = market_info.select(
        "condition_id",
        F.col("_missing").alias("market_missing"),
        "event_category",
        "event_subcategory",
        F.filter(F.array(*[F.col(c) for c in TAG_COLUMNS]), lambda t: t.isNotNull()).alias("tags"),
    )
    return trades.join(dim, "condition_id", "left").select(
        "request_wallet", "transaction_hash", "proxy_wallet", "condition_id", "trade_time",
        "side", "size", "price",
        notional(F.col("size"), F.col("price")).alias("notional"),
        "market_missing", "event_category", "event_subcategory",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    )


def trades_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trade joined to its market's event category, subcategory and tags."""
    return enrich_trades(load_distinct_trades(spark, root), load_market_info(spark, root))


def unmatched_trade_markets(spark: SparkSession, root: str) -> DataFrame:
    """Traded markets without a usable market record, with their trading, as a re-fetch list."""
    info = load_market_info(spark, root).where("_missing").select("condition_id")
    responded = read_table(spark, root, "market_responses").select("condition_id").distinct()
    responded = responded.withColumn("_responded", F.lit(True))
    trading = load_distinct_trades(spark, root).groupBy("condition_id").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_distinct("proxy_wallet").alias("n_wallets"),
        F.max("trade_time").alias("_last"),
    )
    out = info.join(responded, "condition_id", "left").join(trading, "condition_id", "left")
    return out.select(
        "condition_id",
        F.when(F.col("_responded").isNull(), "no_response").otherwise("empty_response").alias("reason"),
        F.coalesce(F.col("n_trades"), F.lit(0)).cast("long").alias("n_trades"),
        F.coalesce(F.col("n_wallets"), F.lit(0)).cast("long").alias("n_wallets"),
        epoch_to_ts(F.col("_last")).alias("last_trade"),
    )


def market_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Markets looked up more than once: how volume and closed state changed between
    the first and the latest usable lookup."""
    responses = read_responses(spark, root, "market_responses")
    rec = first_market_object(F.col("body"))
    usable = responses.select("condition_id", "fetched_at", rec.alias("record")).where(
        F.col("record").isNotNull()
    )
    fields = F.from_json(F.col("record"), "struct<volumeNum:string, closed:string>")
    typed = usable.select(
        "condition_id", "fetched_at",
        F.struct(
            json_double(fields["volumeNum"]).alias("volume"),
            json_bool(fields["closed"]).alias("closed"),
        ).alias("v"),
    )
    agg = typed.groupBy("condition_id").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.min_by("v", "fetched_at").alias("first"),
        F.max_by("v", "fetched_at").alias("last"),
    ).where(F.col("lookups") >= 2)
    return agg.select(
        "condition_id",
        F.col("lookups").cast("long").alias("lookups"),
        "first_at", "last_at",
        F.col("first.volume").alias("volume_first"),
        F.col("last.volume").alias("volume_last"),
        (F.col("last.volume") - F.col("first.volume")).alias("volume_change"),
        F.col("first.closed").alias("closed_first"),
        F.col("last.closed").alias("closed_last"),
    )


def event_market_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per event: its listed markets, how many were traded, and their traded notional."""
    markets = scan_markets(spark, root).where(F.col("first_event_id").isNotNull()).select(
        "condition_id", "first_event_id"
    )
    per_market = load_distinct_trades(spark, root).groupBy("condition_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(notional(F.col("size"), F.col("price"))).alias("notional"),
    )
    events = scan_market_events(spark, root).select(
        F.col("event_id").alias("first_event_id"), F.col("category").alias("event_category")
    )
    rolled = markets.join(per_market, "condition_id", "left").groupBy("first_event_id").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.count("n").alias("n_traded"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_trades"),
        F.coalesce(F.sum("notional"), F.lit(0.0)).alias("notional"),
    )
    return rolled.join(events, "first_event_id", "left").select(
        F.col("first_event_id").alias("event_id"),
        "event_category",
        F.col("n_markets").cast("long").alias("n_markets"),
        F.col("n_traded").cast("long").alias("n_traded"),
        F.col("n_trades").cast("long").alias("n_trades"),
        F.col("notional").cast("double").alias("notional"),
    )


def markets_by_start_month(spark: SparkSession, root: str) -> DataFrame:
    """Market listings per start month: count, closed count and reported volume."""
    markets = scan_markets(spark, root)
    iso = F.col("startDateIso")
    ok = iso.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])")
    month = F.when(
        ok, F.make_date(F.substring(iso, 1, 4).cast("int"), F.substring(iso, 6, 2).cast("int"), F.lit(1))
    )
    return (
        markets.select(month.alias("month"), "closed", "volumeNum")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_markets"),
            F.count(F.when(F.col("closed"), 1)).cast("long").alias("n_closed"),
            F.coalesce(F.sum("volumeNum"), F.lit(0.0)).alias("volume"),
        )
    )


def _event_label_sets(spark: SparkSession, root: str) -> DataFrame:
    events = scan_market_events(spark, root)
    return events.select("event_id", F.explode("labels").alias("tag")).where(
        F.col("tag").isNotNull() & (F.length("tag") > 0)
    ).distinct()


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two tags label the same event, with their Jaccard similarity over events.
    Tag sets per event are small (a handful of labels), so the pairing stays local."""
    labels = _event_label_sets(spark, root)
    per_tag = labels.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a = labels.select("event_id", F.col("tag").alias("tag_a"))
    b = labels.select("event_id", F.col("tag").alias("tag_b"))
    pairs = a.join(b, "event_id").where(F.col("tag_a") < F.col("tag_b"))
    counted = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("events"))
    na = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("na"))
    nb = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("nb"))
    out = counted.join(na, "tag_a").join(nb, "tag_b")
    return out.select(
        "tag_a", "tag_b",
        F.col("events").cast("long").alias("events"),
        (F.col("events") / (F.col("na") + F.col("nb") - F.col("events"))).alias("jaccard"),
    )


def tag_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Tag labels that differ only by surrounding white space or letter case."""
    labels = _event_label_sets(spark, root)
    norm = F.lower(F.regexp_replace(F.col("tag"), r"(?U)^\s+|\s+$", ""))
    return labels.withColumn("norm", norm).groupBy("norm").agg(
        F.array_sort(F.collect_set("tag")).alias("variants"),
        F.count_distinct("tag").cast("long").alias("n_variants"),
        F.count_distinct("event_id").cast("long").alias("n_events"),
    )


BUILD_MARKET_INFO_SQL = f"""
WITH {MARKET_INFO_CTE}
SELECT * FROM market_info
"""

SCAN_MARKETS_SQL = f"""
WITH {SCAN_MARKETS_CTE}
SELECT condition_id, fetched_at, {MARKET_FIELD_LIST}, first_event_id FROM scan_markets
"""

SCAN_MARKET_EVENTS_SQL = f"""
WITH {SCAN_EVENTS_CTE}
SELECT * FROM scan_market_events
"""

MARKET_TAGS_LONG_SQL = f"""
WITH {MARKET_INFO_CTE}
SELECT condition_id, tag FROM market_tags
"""

TRADES_ENRICHED_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, {MARKET_INFO_CTE}
SELECT t.request_wallet, t.transaction_hash, t.proxy_wallet, t.condition_id, t.trade_time,
       t.side, t.size, t.price,
       CASE WHEN isnan(t.size) OR isnan(t.price) THEN NULL ELSE t.size * t.price END AS notional,
       m._missing AS market_missing, m.event_category, m.event_subcategory,
       coalesce(list_filter([m.tag_1, m.tag_2, m.tag_3, m.tag_4, m.tag_5, m.tag_6], lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
FROM distinct_trades t LEFT JOIN market_info m USING (condition_id)
"""

UNMATCHED_TRADE_MARKETS_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, {MARKET_INFO_CTE}
SELECT m.condition_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM market_responses r WHERE r.condition_id = m.condition_id)
            THEN 'no_response' ELSE 'empty_response' END AS reason,
       count(t.transaction_hash)::BIGINT AS n_trades,
       count(DISTINCT t.proxy_wallet)::BIGINT AS n_wallets,
       to_timestamp(max(t.trade_time)) AS last_trade
FROM market_info m LEFT JOIN distinct_trades t USING (condition_id)
WHERE m._missing
GROUP BY m.condition_id
"""

EVENT_MARKET_ROLLUP_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, {SCAN_MARKETS_CTE}, {SCAN_EVENTS_CTE},
per_market AS (
  SELECT condition_id, count(*) AS n,
         sum(CASE WHEN isnan(size) OR isnan(price) THEN NULL ELSE size * price END) AS notional
  FROM distinct_trades GROUP BY condition_id
)
SELECT m.first_event_id AS event_id, e.category AS event_category,
       count(*)::BIGINT AS n_markets, count(p.n)::BIGINT AS n_traded,
       coalesce(sum(p.n), 0)::BIGINT AS n_trades, coalesce(sum(p.notional), 0.0)::DOUBLE AS notional
FROM scan_markets m LEFT JOIN per_market p USING (condition_id)
LEFT JOIN scan_market_events e ON e.event_id = m.first_event_id
WHERE m.first_event_id IS NOT NULL
GROUP BY m.first_event_id, e.category
"""

MARKETS_BY_START_MONTH_SQL = f"""
WITH {SCAN_MARKETS_CTE}
SELECT make_date(substr("startDateIso", 1, 4)::INT, substr("startDateIso", 6, 2)::INT, 1) AS month,
       count(*)::BIGINT AS n_markets, count(*) FILTER (WHERE closed)::BIGINT AS n_closed,
       coalesce(sum("volumeNum"), 0.0) AS volume
FROM scan_markets
WHERE regexp_matches("startDateIso", '^[0-9]{{4}}-(0[1-9]|1[0-2])')
GROUP BY 1
"""

MARKET_REFETCH_CHANGES_SQL = f"""
WITH usable AS (
  SELECT condition_id, fetched_at, {sql_record('body')} AS r FROM market_responses
), typed AS (
  SELECT condition_id, fetched_at,
         CASE WHEN regexp_matches(r->>'volumeNum', '^\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$')
              THEN TRY_CAST(trim(r->>'volumeNum') AS DOUBLE) END AS volume,
         CASE lower(trim(r->>'closed')) WHEN 'true' THEN true WHEN 'false' THEN false END AS closed
  FROM usable WHERE r IS NOT NULL
), agg AS (
  SELECT condition_id, count(*) AS lookups, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
         arg_min(struct_pack(v := volume, c := closed), fetched_at) AS f, arg_max(struct_pack(v := volume, c := closed), fetched_at) AS l
  FROM typed GROUP BY condition_id HAVING count(*) >= 2
)
SELECT condition_id, lookups::BIGINT AS lookups, first_at, last_at, f.v AS volume_first, l.v AS volume_last,
       l.v - f.v AS volume_change, f.c AS closed_first, l.c AS closed_last
FROM agg
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {SCAN_EVENTS_CTE},
lab AS (
  SELECT DISTINCT event_id, tag FROM (SELECT event_id, unnest(labels) AS tag FROM scan_market_events)
  WHERE tag IS NOT NULL AND tag <> ''
), n AS (SELECT tag, count(*) AS n FROM lab GROUP BY tag),
p AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS events
  FROM lab a JOIN lab b ON a.event_id = b.event_id AND a.tag < b.tag GROUP BY 1, 2
)
SELECT p.tag_a, p.tag_b, p.events::BIGINT AS events, p.events / (na.n + nb.n - p.events) AS jaccard
FROM p JOIN n na ON na.tag = p.tag_a JOIN n nb ON nb.tag = p.tag_b
"""

TAG_LABEL_VARIANTS_SQL = f"""
WITH {SCAN_EVENTS_CTE},
lab AS (
  SELECT DISTINCT event_id, tag FROM (SELECT event_id, unnest(labels) AS tag FROM scan_market_events)
  WHERE tag IS NOT NULL AND tag <> ''
)
SELECT lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) AS norm, list_sort(list(DISTINCT tag)) AS variants,
       count(DISTINCT tag)::BIGINT AS n_variants, count(DISTINCT event_id)::BIGINT AS n_events
FROM lab GROUP BY 1
"""
