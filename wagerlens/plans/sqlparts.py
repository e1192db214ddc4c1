"""DuckDB statements shared by the reference queries of several jobs.

They restate, in plain SQL over the raw tables, what the Spark jobs compute,
so tests can check the jobs against an independent formulation.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def sql_double(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '{NUMBER_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def sql_bool(expr: str) -> str:
    return f"(CASE lower(trim({expr})) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def sql_record(body: str) -> str:
    """The record a lookup body holds, as JSON, or NULL."""
    return (
        f"(CASE WHEN NOT json_valid({body}) THEN NULL "
        f"WHEN json_type({body}) = 'OBJECT' AND len(json_keys({body})) > 0 THEN {body}::JSON "
        f"WHEN json_type({body}) = 'ARRAY' AND json_type({body}->0) = 'OBJECT' "
        f"AND len(json_keys({body}->0)) > 0 THEN {body}->0 END)"
    )


DISTINCT_TRADES_CTE = """
distinct_trades AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash
                                 ORDER BY fetched_at, page_offset, page_pos) AS rn
    FROM trades)
  WHERE rn = 1 AND proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
)"""

_FIELDS = [
    ("id", "s"), ("startDate", "s"), ("startDateIso", "s"), ("endDate", "s"), ("endDateIso", "s"),
    ("closedTime", "s"), ("active", "b"), ("closed", "b"), ("resolved", "b"), ("category", "s"),
    ("marketType", "s"), ("formatType", "s"), ("ammType", "s"), ("enableOrderBook", "b"),
    ("fpmmLive", "b"), ("negRisk", "b"), ("enableNegRisk", "b"), ("volume", "d"), ("volumeNum", "d"),
    ("liquidity", "d"), ("liquidityNum", "d"), ("volume24hr", "d"), ("volume1wk", "d"),
    ("volume1mo", "d"), ("volume1yr", "d"), ("outcomes", "s"), ("outcomePrices", "s"),
    ("lastTradePrice", "d"), ("bestBid", "d"), ("bestAsk", "d"), ("fee", "d"),
    ("makerBaseFee", "d"), ("takerBaseFee", "d"),
]


def sql_market_fields(rec: str = "r") -> str:
    out = []
    for name, kind in _FIELDS:
        text = f"({rec}->>'{name}')"
        if kind == "b":
            expr = sql_bool(text)
        elif kind == "d":
            expr = sql_double(text)
        else:
            expr = text
        out.append(f'{expr} AS "{name}"')
    return ",\n    ".join(out)


MARKET_FIELD_LIST = ", ".join(f'"{n}"' for n, _ in _FIELDS)

SCAN_MARKETS_CTE = f"""
latest_market AS (
  SELECT condition_id, fetched_at, {sql_record('body')} AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY fetched_at DESC) AS rn
    FROM market_responses) WHERE rn = 1
), scan_markets AS (
  SELECT condition_id, fetched_at,
    {sql_market_fields('r')},
    CASE WHEN json_type(r->'events'->0) = 'OBJECT' THEN r->'events'->0->>'id' END AS first_event_id
  FROM latest_market WHERE r IS NOT NULL
)"""

SCAN_EVENTS_CTE = f"""
event_records AS (
  SELECT event_id, {sql_record('body')} AS e FROM event_responses
), scan_market_events AS (
  SELECT event_id, e->>'category' AS category, e->>'subcategory' AS subcategory,
    CASE WHEN json_type(e->'tags') = 'ARRAY'
         THEN [x->>'label' for x in json_extract(e, '$.tags[*]')]
         ELSE []::VARCHAR[] END AS labels
  FROM event_records WHERE e IS NOT NULL
)"""

MARKET_INFO_CTE = f"""{SCAN_MARKETS_CTE}, {SCAN_EVENTS_CTE},
traded_ids AS (SELECT DISTINCT condition_id FROM trades WHERE condition_id IS NOT NULL),
mi_base AS (
  SELECT i.condition_id, m.condition_id IS NULL AS _missing, {", ".join(f'm."{n}"' for n, _ in _FIELDS)},
         ev.category AS event_category, ev.subcategory AS event_subcategory, ev.labels[1:6] AS l6
  FROM traded_ids i LEFT JOIN scan_markets m USING (condition_id)
  LEFT JOIN scan_market_events ev ON ev.event_id = m.first_event_id
), mi_cut AS (
  SELECT *, list_position([x IS NULL OR x = '' for x in l6], true) AS blank FROM mi_base
), market_info AS (
  SELECT condition_id, _missing, {MARKET_FIELD_LIST}, event_category, event_subcategory,
    {", ".join(f"(CASE WHEN blank IS NULL THEN l6 ELSE l6[1:blank-1] END)[{i}] AS tag_{i}" for i in range(1, 7))}
  FROM mi_cut
), market_tags AS (
  SELECT DISTINCT condition_id, tag FROM (
    SELECT condition_id, unnest([tag_1, tag_2, tag_3, tag_4, tag_5, tag_6]) AS tag FROM market_info)
  WHERE tag IS NOT NULL AND tag <> ''
)"""


def sql_long(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^\\s*[-+]?[0-9]+\\s*$') THEN TRY_CAST(trim({expr}) AS BIGINT) "
        f"WHEN {sql_double(expr)} = floor({sql_double(expr)}) THEN TRY_CAST({sql_double(expr)} AS BIGINT) END)"
    )


SCAN_LEADERBOARD_CTE = f"""
lb_pages AS (
  SELECT DISTINCT ON (run_id, category, time_period, order_by, page_offset) *
  FROM leaderboard_pages
), lb_elements AS (
  SELECT run_id, category, time_period, order_by, page_offset,
         generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS e
  FROM (SELECT *, json_extract(body, '$[*]') AS arr FROM lb_pages
        WHERE json_valid(body) AND json_type(body) = 'ARRAY')
), scan_leaderboard AS (
  SELECT run_id, category, time_period, order_by, page_offset, pos::INT AS pos,
         page_offset + pos AS seq, e->>'proxyWallet' AS proxy_wallet,
         {sql_long("(e->>'rank')")} AS rank,
         {sql_double("(e->>'pnl')")} AS pnl,
         {sql_double("(e->>'vol')")} AS vol,
         e->>'userName' AS user_name, e->>'xUsername' AS x_username,
         CASE WHEN json_type(e->'verifiedBadge') = 'BOOLEAN' THEN (e->>'verifiedBadge')::BOOLEAN END AS verified_badge,
         e->>'profileImage' AS profile_image
  FROM lb_elements WHERE json_type(e) = 'OBJECT'
), board AS (
  SELECT run_id, seq, proxy_wallet, rank, pnl, vol FROM (
    SELECT run_id, seq, lower(proxy_wallet) AS proxy_wallet, rank, pnl, vol,
           row_number() OVER (PARTITION BY run_id, lower(proxy_wallet) ORDER BY seq) AS rn
    FROM scan_leaderboard WHERE category = 'OVERALL' AND time_period = 'ALL' AND order_by = 'PNL' AND proxy_wallet IS NOT NULL)
  WHERE rn = 1
)"""


def sql_cohort(max_number: int = 100) -> str:
    return f"""
cohort AS (
  SELECT run_id, proxy_wallet AS trader, rank, pnl, vol FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS position FROM board)
  WHERE position <= {max_number}
)"""


def sql_clean_trades(source: str, cutoff_epoch: int, max_offset: int = 10000) -> str:
    return f"""
ct_capped AS (
  SELECT DISTINCT * EXCLUDE (user_name, pseudonym, bio, profile_image, profile_image_optimized)
  FROM {source} WHERE page_offset <= {max_offset}
), ct_stops AS (
  SELECT run_id, request_wallet, min(page_offset) AS stop FROM ct_capped
  WHERE trade_time < {cutoff_epoch} GROUP BY 1, 2
), ct_kept AS (
  SELECT c.* FROM ct_capped c LEFT JOIN ct_stops s USING (run_id, request_wallet)
  WHERE (s.stop IS NULL OR c.page_offset <= s.stop) AND c.trade_time >= {cutoff_epoch}
), clean_trades AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_wallet, transaction_hash
                                 ORDER BY page_offset, page_pos) AS rn FROM ct_kept)
  WHERE rn = 1
)"""


def sql_pnl_points(source: str = "pnl_responses") -> str:
    return f"""
pnl_elements AS (
  SELECT run_id, request_wallet, interval, fidelity, fetched_at,
         generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS e
  FROM (SELECT *, json_extract(body, '$[*]') AS arr FROM {source}
        WHERE json_valid(body) AND json_type(body) = 'ARRAY')
), pnl_points AS (
  SELECT run_id, request_wallet, interval, fidelity, fetched_at, pos::INT AS pos,
         {sql_long("(e->>'t')")} AS t,
         {sql_double("(e->>'p')")} AS value
  FROM pnl_elements WHERE {sql_long("(e->>'t')")} IS NOT NULL
)"""


def sql_histograms(features_sql: str, columns: list[str], bins: int = 50) -> str:
    """Equal-width histogram grid of ``columns`` of the rows of ``features_sql``."""
    unions = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS x FROM feats" for c in columns)

    def edge(i: str, lo: str = "lo", hi: str = "hi") -> str:
        return f"(CASE WHEN {i} >= {bins} THEN {hi} ELSE ({i})::DOUBLE * (({hi} - {lo}) / {float(bins)}) + {lo} END)"

    return f"""
WITH feats AS ({features_sql}),
long AS (SELECT * FROM ({unions}) WHERE x IS NOT NULL AND NOT isnan(x)),
st AS (
  SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM long GROUP BY feature
), g0 AS (
  SELECT l.feature, l.x, s.lo, s.hi,
         least(greatest(floor((l.x - s.lo) / (s.hi - s.lo) * {float(bins)})::INT, 0), {bins - 1}) AS b0
  FROM long l JOIN st s USING (feature)
), g1 AS (SELECT *, CASE WHEN x < {edge("b0")} THEN b0 - 1 ELSE b0 END AS b1 FROM g0),
g2 AS (SELECT *, CASE WHEN b1 < {bins - 1} AND x >= {edge("b1 + 1")} THEN b1 + 1 ELSE b1 END AS b FROM g1),
counts AS (SELECT feature, b, count(*) AS n FROM g2 GROUP BY 1, 2),
grid AS (SELECT feature, lo, hi, unnest(range(0, {bins})) AS b FROM st)
SELECT grid.feature, grid.b::INT AS bin, {edge("grid.b", "grid.lo", "grid.hi")} AS lo,
       {edge("grid.b + 1", "grid.lo", "grid.hi")} AS hi,
       coalesce(counts.n, 0)::BIGINT AS n
FROM grid LEFT JOIN counts ON counts.feature = grid.feature AND counts.b = grid.b
"""
