"""Properties that must hold on real tables, and brute-force checks of the
operators that have no SQL statement."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import trade, trades_df
from wagerlens.operators.ordered import previous_in_order, running_sum_in_order
from wagerlens.plans import activity, approx, feeds, market_stats, models, tags
from wagerlens.sources import read_table


def test_tag_shares_and_concentration_bounds(spark, sf001):
    sizes = tags.wallet_tag_sizes(spark, sf001)
    sums = sizes.where("total_size > 0").groupBy("proxy_wallet").agg(F.sum("tag_frac").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    for r in tags.trader_tag_features(spark, sf001).collect():
        assert -1e-12 <= r.tag_entropy <= math.log(r.n_tags) + 1e-9
        if r.tag_hhi > 0:
            assert 1.0 / r.n_tags - 1e-9 <= r.tag_hhi <= 1.0 + 1e-9


def test_histogram_counts_add_up(spark, sf001):
    feats = activity.trader_activity(spark, sf001)
    hist = activity.activity_histograms(spark, sf001)
    counts = {r.feature: r.n for r in hist.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    for f in activity.ACTIVITY_NUMERIC:
        assert counts.get(f, 0) == feats.where(F.col(f).isNotNull()).count()


def test_results_ignore_time_zone_and_partitioning(spark, odd):
    def snapshot():
        return sorted(tuple(r) for r in activity.trader_activity(spark, odd).collect())

    base = snapshot()
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keep_first_dedup_is_idempotent(spark, odd):
    once = feeds.clean_user_trades(spark, odd)
    keys = ["run_id", "request_wallet", "transaction_hash"]
    assert once.count() == once.select(*keys).distinct().count()


def _reference_page_break(pdf: pd.DataFrame, cutoff: int) -> set:
    kept_rows = set()
    pdf = pdf[pdf.page_offset <= 10000].drop_duplicates("ingest_id")
    for (run, wallet), g in pdf.groupby(["run_id", "request_wallet"]):
        g = g.sort_values(["page_offset", "page_pos"])
        old = g[g.trade_time < cutoff]
        stop = old.page_offset.min() if len(old) else None
        kept, broken = set(), None
        for row in g.itertuples():
            if stop is not None and row.page_offset > stop:
                break
            if pd.isna(row.trade_time) or row.trade_time < cutoff:
                continue
            if row.page_offset == broken:
                continue
            if row.transaction_hash in kept:
                broken = row.page_offset
                continue
            kept.add(row.transaction_hash)
            kept_rows.add((run, wallet, row.page_offset, row.page_pos))
    return kept_rows


def test_page_break_matches_sequential_reference(spark, odd):
    pdf = read_table(spark, odd, "trades").select(
        "ingest_id", "run_id", "request_wallet", "page_offset", "page_pos", "trade_time", "transaction_hash"
    ).toPandas()
    want = _reference_page_break(pdf, 1704067200)
    got = {(r.run_id, r.request_wallet, r.page_offset, r.page_pos)
           for r in feeds.clean_user_trades_page_break(spark, odd).collect()}
    assert got == want


def test_two_level_ordering_equals_single_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((key, rnd.randint(0, 50_000), f"h{i}", rnd.choice([1.0, 2.0, None])))
    df = spark.createDataFrame(rows, "k string, t long, h string, v double")
    bucket = F.floor(F.col("t") / 3600)
    got = previous_in_order(df, ["k"], ["t", "h"], ["t", "v"], bucket)
    got = running_sum_in_order(got, ["k"], ["t", "h"], F.col("v"), bucket, "cum")
    w = Window.partitionBy("k").orderBy("t", "h")
    want = df.select(
        "*", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("cum"),
    )
    cols = ["k", "t", "h", "v", "prev_t", "prev_v", "cum"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_approximations_within_bounds(spark, sf001):
    exact = {r.condition_id: r.n_wallets for r in market_stats.market_unique_traders(spark, sf001).collect()}
    for r in approx.approx_distinct_wallets_per_market(spark, sf001).collect():
        assert abs(r.est_wallets - exact[r.condition_id]) <= max(2, 0.05 * exact[r.condition_id])
    trades = activity.load_distinct_trades(spark, sf001).where(F.col("size").isNotNull() & ~F.isnan("size"))
    sizes = trades.groupBy("condition_id").agg(F.sort_array(F.collect_list("size")).alias("s")).collect()
    sizes = {r.condition_id: r.s for r in sizes}
    for r in approx.approx_trade_size_quantiles(spark, sf001).collect():
        s = sizes[r.condition_id]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            tol = max(1, 0.01 * len(s))
            assert ranks and min(abs(k - q * len(s)) for k in ranks) <= tol + 1
    per_wallet = trades.groupBy("proxy_wallet").count().collect()
    total = activity.load_distinct_trades(spark, sf001).count()
    heavy = {r.proxy_wallet: r.est_trades for r in approx.approx_heavy_hitter_wallets(spark, sf001).collect()}
    exact_all = {r.proxy_wallet: r.n for r in activity.load_distinct_trades(spark, sf001).groupBy("proxy_wallet").agg(F.count(F.lit(1)).alias("n")).collect()}
    for w, n in exact_all.items():
        if n >= 0.01 * total:
            assert w in heavy
        if n < 0.005 * total:
            assert w not in heavy
    assert per_wallet


def test_kmeans_laws(spark, sf001):
    out = models.wallet_segments_kmeans(spark, sf001).toPandas()
    act = activity.trader_activity(spark, sf001).toPandas().set_index("proxy_wallet")
    cols = models.LOG_FEATURES + ["pct_days_active"]
    x = pd.DataFrame(index=act.index)
    for c in models.LOG_FEATURES:
        x[c] = (act[c].astype(float).fillna(0.0)).map(math.log1p)
    x["pct_days_active"] = act["pct_days_active"].astype(float)
    for c in cols:
        sd = x[c].std(ddof=0)
        x[c] = 0.0 if not sd else (x[c] - x[c].mean()) / sd
    x = x.loc[out.proxy_wallet]
    out = out.set_index("proxy_wallet")
    n_distinct = len(x.drop_duplicates())
    assert out.cluster.nunique() == min(8, n_distinct)
    centroids = x.groupby(out.cluster).mean()
    for wallet, row in x.iterrows():
        d = ((centroids - row) ** 2).sum(axis=1) ** 0.5
        assert abs(d.min() - out.loc[wallet, "distance"]) < 1e-6
        assert d.loc[out.loc[wallet, "cluster"]] <= d.min() + 1e-9


def test_page_break_shuffles_whole_rows_once(spark):
    # Made-up pages [a, a, b], [c, b, d], [d, e, f]; the first row of each page was delivered twice.
    pages = [["a", "a", "b"], ["c", "b", "d"], ["d", "e", "f"]]
    rows = [trade(3 * p + i, "w", h, offset=500 * p, pos=i) for p, page in enumerate(pages) for i, h in enumerate(page)]
    cleaned = feeds.clean_trades_page_break(trades_df(spark, rows + rows[::3]))
    assert sorted((r.page_offset, r.transaction_hash) for r in cleaned.collect()) == [(0, "a"), (500, "b"), (500, "c"), (500, "d")]
    plan = cleaned._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1  # the ends of pages; neither copies nor stop pages need one of their own
