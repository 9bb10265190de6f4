"""Reference SQL: what some jobs return, stated independently of Spark.

Each constant is one SELECT over the stored tables (``landed_pages``,
``run_events``, ``series_history``, ``market_history``, ``trade_history``,
``feed_messages``) in the DuckDB dialect. The tests run the same job on Spark
and compare. ``AS_OF`` is the default evaluation instant of the jobs: the
newest landing or run event.
"""

AS_OF = """(SELECT greatest((SELECT max(fetched_at) FROM landed_pages), (SELECT max(event_time) FROM run_events)))"""

# The current tables, ingested from landed pages: page cutoff, record scan,
# constraints, typed columns, and last (series, markets) or first (trades)
# arrival per key.
CURRENT_TABLES = """
WITH pages AS (SELECT DISTINCT endpoint, poll_id, page_no, fetched_at, body FROM landed_pages),
meta AS (
  SELECT endpoint, poll_id, page_no,
    CASE WHEN json_valid(body) AND json_type(body, '$.' || endpoint) = 'ARRAY'
         THEN json_array_length(body, '$.' || endpoint) ELSE 0 END::INTEGER AS items,
    CASE WHEN NOT json_valid(body) THEN true
         WHEN json_type(body, '$.' || endpoint) IS DISTINCT FROM 'ARRAY' THEN true
         WHEN json_extract_string(body, '$.cursor') IS NULL OR json_extract_string(body, '$.cursor') = '' THEN true
         WHEN json_array_length(body, '$.' || endpoint) < 1000 THEN true
         ELSE false END AS terminal
  FROM pages WHERE endpoint IN ('markets', 'trades') AND page_no >= 1
),
ranked AS (
  SELECT *, row_number() OVER w AS rn,
    coalesce(bool_or(terminal) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ended
  FROM meta WINDOW w AS (PARTITION BY endpoint, poll_id ORDER BY page_no)
),
kept AS (SELECT endpoint, poll_id, page_no, items, terminal FROM ranked WHERE page_no = rn AND page_no <= 50 AND NOT ended),
paged AS (
  SELECT p.endpoint, p.poll_id, p.page_no, p.fetched_at, CAST(json_extract(p.body, '$.' || p.endpoint) AS JSON[]) AS arr
  FROM pages p JOIN kept k USING (endpoint, poll_id, page_no)
  WHERE json_valid(p.body) AND json_type(p.body, '$.' || p.endpoint) = 'ARRAY'
),
recs AS (
  SELECT endpoint, poll_id, page_no, fetched_at, unnest(arr) AS r, unnest(range(len(arr))) AS pos FROM paged
),
series_pages AS (
  SELECT poll_id, fetched_at, CAST(json_extract(body, '$.series') AS JSON[]) AS arr FROM pages
  WHERE endpoint = 'series' AND page_no = 1 AND json_valid(body) AND json_type(body, '$.series') = 'ARRAY'
),
series_recs AS (SELECT poll_id, fetched_at, unnest(arr) AS r, unnest(range(len(arr))) AS pos FROM series_pages),
m0 AS (
  SELECT poll_id, page_no, pos, fetched_at AS ingested_at,
    r->>'$.ticker' AS ticker, r->>'$.event_ticker' AS event_ticker, r->>'$.title' AS title,
    r->>'$.status' AS status, r->>'$.market_type' AS market_type, r->>'$.result' AS result,
    r->>'$.yes_sub_title' AS yes_sub_title, r->>'$.no_sub_title' AS no_sub_title,
    r->>'$.expiration_value' AS expiration_value, r->>'$.strike_type' AS strike_type,
    r->>'$.rules_primary' AS rules_primary,
    TRY_CAST(r->>'$.close_time' AS TIMESTAMPTZ) AS close_time,
    TRY_CAST(r->>'$.expiration_time' AS TIMESTAMPTZ) AS expiration_time,
    TRY_CAST(r->>'$.expected_expiration_time' AS TIMESTAMPTZ) AS expected_expiration_time,
    TRY_CAST(r->>'$.open_time' AS TIMESTAMPTZ) AS open_time,
    TRY_CAST(r->>'$.created_time' AS TIMESTAMPTZ) AS created_time,
    TRY_CAST(r->>'$.updated_time' AS TIMESTAMPTZ) AS updated_time,
    TRY_CAST(nullif(r->>'$.last_price_dollars', '') AS DECIMAL(10,4)) AS last_price_dollars,
    TRY_CAST(nullif(r->>'$.yes_bid_dollars', '') AS DECIMAL(10,4)) AS yes_bid_dollars,
    TRY_CAST(nullif(r->>'$.yes_ask_dollars', '') AS DECIMAL(10,4)) AS yes_ask_dollars,
    TRY_CAST(nullif(r->>'$.no_bid_dollars', '') AS DECIMAL(10,4)) AS no_bid_dollars,
    TRY_CAST(nullif(r->>'$.no_ask_dollars', '') AS DECIMAL(10,4)) AS no_ask_dollars,
    TRY_CAST(nullif(r->>'$.notional_value_dollars', '') AS DECIMAL(10,4)) AS notional_value_dollars,
    TRY_CAST(nullif(r->>'$.volume_fp', '') AS DECIMAL(20,2)) AS volume_fp,
    TRY_CAST(nullif(r->>'$.volume_24h_fp', '') AS DECIMAL(20,2)) AS volume_24h_fp,
    TRY_CAST(nullif(r->>'$.open_interest_fp', '') AS DECIMAL(20,2)) AS open_interest_fp,
    TRY_CAST(nullif(r->>'$.liquidity_dollars', '') AS DECIMAL(20,4)) AS liquidity_dollars,
    CASE WHEN json_type(r, '$.can_close_early') = 'BOOLEAN' THEN (r->>'$.can_close_early')::BOOLEAN END AS can_close_early,
    coalesce(json_type(r, '$.can_close_early') NOT IN ('BOOLEAN', 'NULL'), false) AS bad_boolean,
    coalesce(list_bool_or([nullif(r->>('$.' || f), '') IS NOT NULL AND TRY_CAST(nullif(r->>('$.' || f), '') AS DECIMAL(10,4)) IS NULL
                     FOR f IN ['last_price_dollars', 'yes_bid_dollars', 'yes_ask_dollars', 'no_bid_dollars', 'no_ask_dollars', 'notional_value_dollars']])
    OR list_bool_or([nullif(r->>('$.' || f), '') IS NOT NULL AND TRY_CAST(nullif(r->>('$.' || f), '') AS DECIMAL(20,2)) IS NULL
                     FOR f IN ['volume_fp', 'volume_24h_fp', 'open_interest_fp']])
    OR (nullif(r->>'$.liquidity_dollars', '') IS NOT NULL AND TRY_CAST(nullif(r->>'$.liquidity_dollars', '') AS DECIMAL(20,4)) IS NULL),
    false) AS bad_number,
    coalesce(list_bool_or([r->>('$.' || f) IS NOT NULL AND TRY_CAST(r->>('$.' || f) AS TIMESTAMPTZ) IS NULL
                     FOR f IN ['close_time', 'expiration_time', 'expected_expiration_time', 'open_time', 'created_time', 'updated_time']]),
    false) AS bad_time,
    coalesce(json_type(r, '$.ticker'), 'NULL') = 'NULL' AS missing_key,
    false AS missing_required
  FROM recs WHERE endpoint = 'markets'
),
t0 AS (
  SELECT poll_id, page_no, pos, fetched_at AS ingested_at,
    r->>'$.trade_id' AS trade_id, r->>'$.ticker' AS ticker, r->>'$.taker_side' AS taker_side,
    TRY_CAST(nullif(r->>'$.yes_price_dollars', '') AS DECIMAL(10,4)) AS yes_price_dollars,
    TRY_CAST(nullif(r->>'$.no_price_dollars', '') AS DECIMAL(10,4)) AS no_price_dollars,
    TRY_CAST(nullif(r->>'$.count_fp', '') AS DECIMAL(20,2)) AS count_fp,
    TRY_CAST(r->>'$.created_time' AS TIMESTAMPTZ) AS created_time,
    false AS bad_boolean,
    coalesce(list_bool_or([nullif(r->>('$.' || f), '') IS NOT NULL AND TRY_CAST(nullif(r->>('$.' || f), '') AS DECIMAL(10,4)) IS NULL
                     FOR f IN ['yes_price_dollars', 'no_price_dollars']])
    OR (nullif(r->>'$.count_fp', '') IS NOT NULL AND TRY_CAST(nullif(r->>'$.count_fp', '') AS DECIMAL(20,2)) IS NULL),
    false) AS bad_number,
    coalesce(r->>'$.created_time' IS NOT NULL AND TRY_CAST(r->>'$.created_time' AS TIMESTAMPTZ) IS NULL, false) AS bad_time,
    coalesce(json_type(r, '$.trade_id'), 'NULL') = 'NULL' AS missing_key,
    (coalesce(json_type(r, '$.ticker'), 'NULL') = 'NULL') OR (coalesce(json_type(r, '$.created_time'), 'NULL') = 'NULL')
      AS missing_required
  FROM recs WHERE endpoint = 'trades'
),
s0 AS (
  SELECT poll_id, 1 AS page_no, pos, fetched_at AS ingested_at,
    r->>'$.ticker' AS ticker,
    CASE WHEN json_type(r, '$.title') IS NULL THEN '' ELSE r->>'$.title' END AS title,
    r->>'$.category' AS category, r->>'$.frequency' AS frequency,
    CASE WHEN json_type(r, '$.tags') IS NULL THEN [] ELSE TRY_CAST(r->'$.tags' AS VARCHAR[]) END AS tags,
    r->>'$.fee_type' AS fee_type,
    CASE WHEN json_type(r, '$.fee_multiplier') IS NULL THEN 1
         ELSE TRY_CAST(round(TRY_CAST(nullif(r->>'$.fee_multiplier', '') AS DECIMAL(38,9)), 0) AS INTEGER) END AS fee_multiplier,
    r->>'$.contract_url' AS contract_url,
    CASE WHEN json_type(r, '$.settlement_sources') IS NULL THEN '[]'
         WHEN json_type(r, '$.settlement_sources') = 'NULL' THEN NULL
         ELSE CAST(r->'$.settlement_sources' AS VARCHAR) END AS settlement_sources,
    TRY_CAST(r->>'$.last_updated_ts' AS TIMESTAMPTZ) AS last_updated_ts,
    false AS bad_boolean,
    coalesce(nullif(r->>'$.fee_multiplier', '') IS NOT NULL
        AND TRY_CAST(round(TRY_CAST(nullif(r->>'$.fee_multiplier', '') AS DECIMAL(38,9)), 0) AS INTEGER) IS NULL, false)
      AS bad_number,
    coalesce(r->>'$.last_updated_ts' IS NOT NULL AND TRY_CAST(r->>'$.last_updated_ts' AS TIMESTAMPTZ) IS NULL, false)
      AS bad_time,
    coalesce(json_type(r, '$.ticker'), 'NULL') = 'NULL' AS missing_key,
    coalesce(json_type(r, '$.title') = 'NULL', false) AS missing_required
  FROM series_recs
),
m AS (SELECT *, bad_boolean OR bad_number OR bad_time OR missing_key OR missing_required AS rejected FROM m0),
t AS (SELECT *, bad_boolean OR bad_number OR bad_time OR missing_key OR missing_required AS rejected FROM t0),
s AS (SELECT *, bad_boolean OR bad_number OR bad_time OR missing_key OR missing_required AS rejected FROM s0),
markets AS (
  SELECT * EXCLUDE (poll_id, page_no, pos, rejected, rn, bad_boolean, bad_number, bad_time, missing_key, missing_required)
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY poll_id DESC, page_no DESC, pos DESC) AS rn
        FROM m WHERE NOT rejected) WHERE rn = 1
),
trades AS (
  SELECT trade_id, ticker, taker_side, yes_price_dollars, no_price_dollars, count_fp, created_time, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY poll_id, page_no, pos) AS rn
    FROM t WHERE NOT rejected) WHERE rn = 1
),
series AS (
  SELECT ticker, title, category, frequency, tags, fee_type, fee_multiplier, contract_url, settlement_sources,
         last_updated_ts, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY poll_id DESC, pos DESC) AS rn
    FROM s WHERE NOT rejected) WHERE rn = 1
),
tag_docs AS (
  SELECT poll_id, fetched_at, CAST(json_extract(body, '$.tags_by_categories') AS MAP(VARCHAR, JSON)) AS cats
  FROM pages WHERE endpoint = 'tags' AND page_no = 1 AND json_valid(body)
    AND json_type(body, '$.tags_by_categories') = 'OBJECT'
),
tag_lists AS (SELECT poll_id, fetched_at, unnest(map_keys(cats)) AS category, unnest(map_values(cats)) AS lst FROM tag_docs),
tag_pairs AS (
  SELECT poll_id, fetched_at, category, unnest(CAST(lst AS VARCHAR[])) AS tag FROM tag_lists
  WHERE json_type(lst) = 'ARRAY'
),
categories_tags AS (
  SELECT category, tag, min(fetched_at) AS ingested_at FROM (
    SELECT *, min(poll_id) OVER (PARTITION BY category, tag) AS first_poll FROM tag_pairs)
  WHERE poll_id = first_poll GROUP BY category, tag
),
sport_docs AS (
  SELECT poll_id, fetched_at, CAST(json_extract(body, '$.filters_by_sports') AS MAP(VARCHAR, JSON)) AS sports
  FROM pages WHERE endpoint = 'sports' AND page_no = 1 AND json_valid(body)
    AND json_type(body, '$.filters_by_sports') = 'OBJECT'
),
sport_objs AS (SELECT poll_id, fetched_at, unnest(map_keys(sports)) AS sport, unnest(map_values(sports)) AS o FROM sport_docs),
sport_top AS (
  SELECT poll_id, fetched_at, sport, unnest(CAST(o->'$.scopes' AS VARCHAR[])) AS scope, '' AS competition
  FROM sport_objs WHERE json_type(o, '$.scopes') = 'ARRAY'
),
sport_comps AS (
  SELECT poll_id, fetched_at, sport, unnest(map_keys(c)) AS competition, unnest(map_values(c)) AS co FROM (
    SELECT poll_id, fetched_at, sport, CAST(o->'$.competitions' AS MAP(VARCHAR, JSON)) AS c
    FROM sport_objs WHERE json_type(o, '$.competitions') = 'OBJECT')
),
sport_nested AS (
  SELECT poll_id, fetched_at, sport, unnest(CAST(co->'$.scopes' AS VARCHAR[])) AS scope, competition
  FROM sport_comps WHERE json_type(co, '$.scopes') = 'ARRAY'
),
sport_triples AS (SELECT * FROM sport_top UNION ALL SELECT * FROM sport_nested),
sports_filters AS (
  SELECT sport, scope, competition, min(fetched_at) AS ingested_at FROM (
    SELECT *, min(poll_id) OVER (PARTITION BY sport, scope, competition) AS first_poll FROM sport_triples)
  WHERE poll_id = first_poll GROUP BY sport, scope, competition
)
"""

VOLUME_BY_CATEGORY = CURRENT_TABLES + """
SELECT s.category, count(*)::BIGINT AS market_count,
       CAST(sum(m.volume_fp) AS DECIMAL(30,2)) AS total_volume,
       CAST(sum(m.open_interest_fp) AS DECIMAL(30,2)) AS total_oi
FROM markets m JOIN series s ON m.event_ticker = s.ticker
WHERE m.status = 'active'
GROUP BY s.category
ORDER BY total_volume DESC NULLS LAST, s.category ASC NULLS LAST
"""

STATUS_DISTRIBUTION = CURRENT_TABLES + """
SELECT status, count(*)::BIGINT AS cnt FROM markets GROUP BY status ORDER BY cnt DESC, status ASC NULLS LAST
"""

TAKER_SIDE_VOLUME = CURRENT_TABLES + """
SELECT taker_side, count(*)::BIGINT AS trade_count, CAST(sum(count_fp) AS DECIMAL(30,2)) AS total_contracts,
       CAST(round(avg(yes_price_dollars), 4) AS DECIMAL(6,4)) AS avg_yes_price
FROM trades GROUP BY taker_side ORDER BY trade_count DESC, taker_side ASC NULLS LAST
"""

SERIES_BY_CATEGORY = CURRENT_TABLES + """
SELECT coalesce(category, '(uncategorized)') AS category, count(*)::BIGINT AS series_count
FROM series GROUP BY series.category ORDER BY series_count DESC, 1 ASC
"""

TOP_MARKETS_BY_VOLUME = CURRENT_TABLES + """
SELECT ticker, title, status, last_price_dollars, volume_24h_fp, open_interest_fp FROM markets
WHERE status = 'active' ORDER BY volume_24h_fp DESC NULLS LAST, ticker LIMIT 10
"""

RECENT_TRADES = CURRENT_TABLES + """
SELECT trade_id, ticker, taker_side, yes_price_dollars, no_price_dollars, count_fp, created_time
FROM trades ORDER BY created_time DESC NULLS LAST, trade_id LIMIT 20
"""

SPREAD_ANALYSIS = CURRENT_TABLES + """
SELECT ticker, title, CAST(yes_ask_dollars - yes_bid_dollars AS DECIMAL(11,4)) AS spread,
       yes_bid_dollars, yes_ask_dollars, volume_24h_fp
FROM markets WHERE status = 'active' AND yes_bid_dollars IS NOT NULL AND yes_ask_dollars IS NOT NULL
ORDER BY spread DESC, ticker LIMIT 20
"""

ORPHAN_TRADES = CURRENT_TABLES + """
SELECT count(DISTINCT t.ticker)::BIGINT AS orphan_tickers, count(*)::BIGINT AS orphan_trades
FROM trades t WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE m.ticker = t.ticker)
"""

TRADES_TODAY = CURRENT_TABLES + f"""
SELECT count(*)::BIGINT AS trade_count, CAST(sum(count_fp) AS DECIMAL(30,2)) AS total_contracts,
       CAST(avg(yes_price_dollars) AS DOUBLE) AS avg_yes_price
FROM trades WHERE created_time >= CAST(CAST(timezone('UTC', {AS_OF}) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

CHECK_PRICE_PARITY = CURRENT_TABLES + """
SELECT 'price_parity' AS "check", 'trades' AS table_name,
       CASE WHEN n > 0 THEN 'WARN' ELSE 'PASS' END AS status, n AS observed,
       'abs(yes + no - 1) > 0.01' AS detail
FROM (SELECT count(*) FILTER (WHERE yes_price_dollars IS NOT NULL AND no_price_dollars IS NOT NULL
                               AND abs(yes_price_dollars + no_price_dollars - 1.00) > 0.01)::BIGINT AS n FROM trades)
"""

CURRENT_MARKETS_FROM_HISTORY = """
SELECT ticker, event_ticker, title, status, market_type, result, yes_sub_title, no_sub_title, expiration_value,
       strike_type, rules_primary, close_time, expiration_time, expected_expiration_time, open_time, created_time,
       updated_time, last_price_dollars, yes_bid_dollars, yes_ask_dollars, no_bid_dollars, no_ask_dollars,
       notional_value_dollars, volume_fp, volume_24h_fp, open_interest_fp, liquidity_dollars, can_close_early,
       ingested_at, record_metadata
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, record_metadata DESC) AS rn
      FROM market_history) WHERE rn = 1
"""

CURRENT_SERIES_FROM_HISTORY = """
SELECT ticker, title, category, frequency, tags, fee_type, fee_multiplier, contract_url, settlement_sources,
       last_updated_ts, ingested_at, record_metadata
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, record_metadata DESC) AS rn
      FROM series_history) WHERE rn = 1
"""

CURRENT_TRADES_FROM_HISTORY = """
SELECT trade_id, ticker, taker_side, yes_price_dollars, no_price_dollars, count_fp, created_time, ingested_at,
       record_metadata
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at, record_metadata) AS rn
      FROM trade_history) WHERE rn = 1
"""

VOLUME_BY_CATEGORY_HISTORY = f"""
WITH m AS ({CURRENT_MARKETS_FROM_HISTORY}), s AS ({CURRENT_SERIES_FROM_HISTORY})
SELECT s.category, count(*)::BIGINT AS market_count, sum(m.volume_fp) AS total_volume,
       sum(m.open_interest_fp) AS total_oi
FROM m JOIN s ON m.event_ticker = s.ticker WHERE m.status = 'active'
GROUP BY s.category ORDER BY total_volume DESC NULLS LAST, s.category ASC NULLS LAST
"""

FRESHNESS_HISTORY = """
SELECT 'series' AS tbl, count(*)::BIGINT AS row_count, max(ingested_at) AS latest_ingest FROM series_history
UNION ALL SELECT 'markets', count(*)::BIGINT, max(ingested_at) FROM market_history
UNION ALL SELECT 'trades', count(*)::BIGINT, max(ingested_at) FROM trade_history
"""

GOVERNED_TRADES_ANALYST = """
SELECT sha256(trade_id) AS trade_id, ticker, taker_side, round(yes_price_dollars, 1) AS yes_price_dollars,
       round(no_price_dollars, 1) AS no_price_dollars, round(count_fp, 1) AS count_fp, created_time, ingested_at,
       CAST(NULL AS VARCHAR) AS record_metadata
FROM trade_history
"""

TOPIC_COUNTS = """
SELECT topic, count(*)::BIGINT AS messages FROM feed_messages GROUP BY topic
"""

# The run log folded from its events: earliest start, latest finish (an error
# winning a tie), running with zero counts when there is no finish.
RUN_LOG_CTES = """
e AS (SELECT DISTINCT * FROM run_events),
fin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id
                   ORDER BY event_time DESC, (status = 'error') DESC, status DESC) AS rn
                 FROM e WHERE phase = 'finish') WHERE rn = 1
),
runs AS (
  SELECT log_id, min(event_time) FILTER (WHERE phase = 'start') AS started_at,
         coalesce(min(endpoint) FILTER (WHERE phase = 'start'), min(endpoint)) AS endpoint
  FROM e GROUP BY log_id
),
log AS (
  SELECT r.log_id, r.endpoint,
         CASE WHEN f.log_id IS NULL THEN 0 ELSE f.records_fetched END::INTEGER AS records_fetched,
         CASE WHEN f.log_id IS NULL THEN 0 ELSE f.records_upserted END::INTEGER AS records_upserted,
         r.started_at, f.event_time AS completed_at,
         CASE WHEN f.log_id IS NULL THEN 'running' ELSE f.status END AS status,
         f.error_message, f.duration_ms::INTEGER AS duration_ms
  FROM runs r LEFT JOIN fin f USING (log_id)
)
"""

RUN_LOG = "WITH " + RUN_LOG_CTES + "SELECT * FROM log"

CHECK_RUN_HEALTH = f"""
WITH {RUN_LOG_CTES}, c AS (
  SELECT count(*) FILTER (WHERE status = 'success')::BIGINT AS ok,
         count(*) FILTER (WHERE status = 'running' AND started_at < {AS_OF} - INTERVAL 1 HOUR)::BIGINT AS stale,
         count(*) FILTER (WHERE status = 'error' AND started_at > {AS_OF} - INTERVAL 24 HOUR)::BIGINT AS errors
  FROM log)
SELECT 'any_success' AS "check", 'ingestion_log' AS table_name, CASE WHEN ok = 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       ok AS observed, CAST(NULL AS VARCHAR) AS detail FROM c
UNION ALL SELECT 'stale_running', 'ingestion_log', CASE WHEN stale > 0 THEN 'WARN' ELSE 'PASS' END, stale, NULL FROM c
UNION ALL SELECT 'recent_errors', 'ingestion_log', CASE WHEN errors > 0 THEN 'WARN' ELSE 'PASS' END, errors, NULL FROM c
"""

EXPIRE_RUNS = f"""
WITH {RUN_LOG_CTES}
SELECT * FROM log WHERE started_at IS NULL OR started_at >= {AS_OF} - INTERVAL 30 DAY
"""

RUN_HISTORY = f"""
WITH {RUN_LOG_CTES}
SELECT log_id, endpoint, records_fetched, records_upserted, status, error_message,
       CAST(duration_ms AS VARCHAR) || 'ms' AS duration,
       strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS started,
       strftime(timezone('UTC', completed_at), '%Y-%m-%d %H:%M:%S') AS completed
FROM log ORDER BY started_at DESC NULLS LAST, log_id DESC LIMIT 30
"""

MARKET_COLUMNS = """ticker, event_ticker, title, status, market_type, result, yes_sub_title, no_sub_title,
expiration_value, strike_type, rules_primary, close_time, expiration_time, expected_expiration_time, open_time,
created_time, updated_time, last_price_dollars, yes_bid_dollars, yes_ask_dollars, no_bid_dollars, no_ask_dollars,
notional_value_dollars, volume_fp, volume_24h_fp, open_interest_fp, liquidity_dollars, can_close_early"""

PAGE_CUTOFF = CURRENT_TABLES + """
SELECT endpoint, poll_id, page_no, items, terminal FROM kept
"""

ENFORCE_CONSTRAINTS = CURRENT_TABLES + """
SELECT endpoint, poll_id, page_no::INTEGER AS page_no, pos::INTEGER AS pos, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([CASE WHEN bad_boolean THEN 'bad_boolean' END, CASE WHEN bad_number THEN 'bad_number' END,
                         CASE WHEN bad_time THEN 'bad_time' END, CASE WHEN missing_key THEN 'missing_key' END,
                         CASE WHEN missing_required THEN 'missing_required' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT 'series' AS endpoint, poll_id, page_no, pos, bad_boolean, bad_number, bad_time, missing_key, missing_required FROM s
        UNION ALL SELECT 'markets', poll_id, page_no, pos, bad_boolean, bad_number, bad_time, missing_key, missing_required FROM m
        UNION ALL SELECT 'trades', poll_id, page_no, pos, bad_boolean, bad_number, bad_time, missing_key, missing_required FROM t))
"""

INGEST_SERIES_CURRENT = CURRENT_TABLES + "SELECT * FROM series"
INGEST_MARKETS_CURRENT = CURRENT_TABLES + f"SELECT {MARKET_COLUMNS}, ingested_at FROM markets"
INGEST_TRADES_CURRENT = CURRENT_TABLES + "SELECT * FROM trades"
INGEST_TAGS_CURRENT = CURRENT_TABLES + "SELECT category, tag, ingested_at FROM categories_tags"

INGEST_SUMMARY = CURRENT_TABLES + """,
per_feed AS (
  SELECT 'series' AS endpoint, count(*) AS f, count(*) FILTER (WHERE NOT rejected) AS w,
         count(*) FILTER (WHERE rejected) AS r FROM s
  UNION ALL SELECT 'markets', count(*), count(*) FILTER (WHERE NOT rejected), count(*) FILTER (WHERE rejected) FROM m
  UNION ALL SELECT 'trades', count(*), count(DISTINCT trade_id) FILTER (WHERE NOT rejected),
                   count(*) FILTER (WHERE rejected) FROM t
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tag_pairs), (SELECT count(*) FROM categories_tags), 0
  UNION ALL SELECT 'sports', (SELECT count(*) FROM sport_triples), (SELECT count(*) FROM sports_filters), 0
)
SELECT endpoint, f::BIGINT AS records_fetched, w::BIGINT AS records_written, r::BIGINT AS records_rejected FROM per_feed
UNION ALL SELECT NULL, sum(f)::BIGINT, sum(w)::BIGINT, sum(r)::BIGINT FROM per_feed
"""

CHECK_NON_EMPTY = CURRENT_TABLES + """
SELECT 'non_empty' AS "check", tbl AS table_name, CASE WHEN n = 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS observed, CAST(NULL AS VARCHAR) AS detail
FROM (SELECT 'series' AS tbl, count(*)::BIGINT AS n FROM series
      UNION ALL SELECT 'markets', count(*) FROM markets UNION ALL SELECT 'trades', count(*) FROM trades)
"""

CHECK_UNIQUE_KEYS = CURRENT_TABLES + """
SELECT 'unique_keys' AS "check", tbl AS table_name,
       CASE WHEN n_rows <> n_keys OR repeated > 0 THEN 'FAIL' ELSE 'PASS' END AS status, repeated AS observed,
       key AS detail
FROM (SELECT 'series' AS tbl, 'ticker' AS key, count(*) AS n_rows, count(DISTINCT ticker) AS n_keys,
             (SELECT count(*) FROM (SELECT ticker FROM series WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))::BIGINT AS repeated
      FROM series
      UNION ALL SELECT 'markets', 'ticker', count(*), count(DISTINCT ticker),
             (SELECT count(*) FROM (SELECT ticker FROM markets WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))
      FROM markets
      UNION ALL SELECT 'trades', 'trade_id', count(*), count(DISTINCT trade_id),
             (SELECT count(*) FROM (SELECT trade_id FROM trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1))
      FROM trades)
"""

CHECK_NOT_NULL = CURRENT_TABLES + """
SELECT 'not_null' AS "check", tbl AS table_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS observed, col AS detail
FROM (SELECT 'series' AS tbl, 'ticker' AS col, count(*) FILTER (WHERE ticker IS NULL)::BIGINT AS n FROM series
      UNION ALL SELECT 'series', 'title', count(*) FILTER (WHERE title IS NULL) FROM series
      UNION ALL SELECT 'trades', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM trades
      UNION ALL SELECT 'trades', 'created_time', count(*) FILTER (WHERE created_time IS NULL) FROM trades)
"""

CHECK_NON_NEGATIVE = CURRENT_TABLES + """
SELECT 'non_negative' AS "check", tbl AS table_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS observed, cols AS detail
FROM (SELECT 'markets' AS tbl, 'last_price_dollars' AS cols,
             count(*) FILTER (WHERE last_price_dollars < 0)::BIGINT AS n FROM markets
      UNION ALL SELECT 'trades', 'yes_price_dollars, no_price_dollars',
             count(*) FILTER (WHERE yes_price_dollars < 0 OR no_price_dollars < 0) FROM trades)
"""

CHECK_STATUS_DOMAIN = CURRENT_TABLES + """
SELECT 'status_domain' AS "check", 'markets' AS table_name, CASE WHEN n > 0 THEN 'WARN' ELSE 'PASS' END AS status,
       n AS observed, CASE WHEN n > 0 THEN vals END AS detail
FROM (SELECT count(*)::BIGINT AS n, string_agg(DISTINCT status, ', ' ORDER BY status) AS vals FROM markets
      WHERE status IS NOT NULL AND status NOT IN ('active', 'closed', 'settled', 'finalized', 'halted', 'inactive',
                                                  'canceled', 'determined', 'unopened', 'initialized'))
"""

CHECK_FRESHNESS = CURRENT_TABLES + f"""
SELECT 'freshness' AS "check", tbl AS table_name,
       CASE WHEN last > {AS_OF} - INTERVAL 24 HOUR THEN 'PASS' ELSE 'WARN' END AS status,
       CAST(round((epoch_us({AS_OF}) - epoch_us(last)) / 1000000.0) AS BIGINT) AS observed,
       'max age 24h' AS detail
FROM (SELECT 'trades' AS tbl, max(ingested_at) AS last FROM trades
      UNION ALL SELECT 'markets', max(ingested_at) FROM markets)
"""

FRESHNESS_CURRENT = CURRENT_TABLES + f"""
SELECT tbl, n AS rows, latest_record,
       CAST(round((epoch_us({AS_OF}) - epoch_us(last)) / 1000000.0) AS BIGINT)::VARCHAR || 's ago' AS last_ingest
FROM (SELECT 'trades' AS tbl, count(*)::BIGINT AS n, max(created_time) AS latest_record, max(ingested_at) AS last FROM trades
      UNION ALL SELECT 'markets', count(*), max(updated_time), max(ingested_at) FROM markets
      UNION ALL SELECT 'series', count(*), max(last_updated_ts), max(ingested_at) FROM series)
"""

TABLE_ROW_COUNTS = CURRENT_TABLES + ", " + RUN_LOG_CTES + """
SELECT * FROM (SELECT 'series' AS table_name, count(*)::BIGINT AS row_count FROM series
  UNION ALL SELECT 'markets', count(*) FROM markets UNION ALL SELECT 'trades', count(*) FROM trades
  UNION ALL SELECT 'categories_tags', count(*) FROM categories_tags
  UNION ALL SELECT 'sports_filters', count(*) FROM sports_filters
  UNION ALL SELECT 'ingestion_log', count(*) FROM log) ORDER BY table_name
"""

SERIES_LISTING = CURRENT_TABLES + """
SELECT category, ticker, title, frequency, array_to_string(tags, ', ') AS tags FROM series
ORDER BY category ASC NULLS LAST, ticker
"""

ACTIVE_MARKETS_BOARD = CURRENT_TABLES + """
SELECT ticker, title, status, last_price_dollars AS price, volume_24h_fp AS vol_24h, open_interest_fp AS oi,
       strftime(timezone('UTC', close_time), '%Y-%m-%d %H:%M') AS closes
FROM markets WHERE status = 'active' ORDER BY volume_24h_fp DESC NULLS LAST, ticker LIMIT 20
"""

TRADE_TAPE = CURRENT_TABLES + """
SELECT trade_id, ticker, taker_side, yes_price_dollars AS yes_px, no_price_dollars AS no_px, count_fp AS qty,
       strftime(timezone('UTC', created_time), '%Y-%m-%d %H:%M:%S') AS traded_at
FROM trades ORDER BY created_time DESC NULLS LAST, trade_id LIMIT 20
"""

SEMANTIC_FACTS = CURRENT_TABLES + """
SELECT 'market' AS entity, ticker AS id, fact, value FROM (
  SELECT ticker, 'last_price' AS fact, last_price_dollars::DOUBLE AS value FROM markets
  UNION ALL SELECT ticker, 'yes_bid', yes_bid_dollars::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'yes_ask', yes_ask_dollars::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'no_bid', no_bid_dollars::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'no_ask', no_ask_dollars::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'volume', volume_fp::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'volume_24h', volume_24h_fp::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'open_interest', open_interest_fp::DOUBLE FROM markets
  UNION ALL SELECT ticker, 'liquidity', liquidity_dollars::DOUBLE FROM markets)
UNION ALL
SELECT 'trade', trade_id, fact, value FROM (
  SELECT trade_id, 'yes_price' AS fact, yes_price_dollars::DOUBLE AS value FROM trades
  UNION ALL SELECT trade_id, 'no_price', no_price_dollars::DOUBLE FROM trades
  UNION ALL SELECT trade_id, 'quantity', count_fp::DOUBLE FROM trades)
"""

SEMANTIC_DIMENSIONS = CURRENT_TABLES + """
SELECT t.trade_id, t.taker_side, t.created_time AS trade_time, t.ingested_at,
       m.ticker AS market_ticker, m.title AS market_title, m.status AS market_status, m.market_type, m.result,
       m.strike_type, m.close_time, m.open_time, m.created_time,
       s.ticker AS series_ticker, s.title AS series_title, s.category, s.frequency
FROM trades t LEFT JOIN markets m ON t.ticker = m.ticker LEFT JOIN series s ON m.event_ticker = s.ticker
"""

MARKET_METRICS = CURRENT_TABLES + """
SELECT s.category,
       CAST(sum(m.volume_fp) AS DECIMAL(30,2)) AS total_volume,
       CAST(sum(m.volume_24h_fp) AS DECIMAL(30,2)) AS total_volume_24h,
       CAST(sum(m.open_interest_fp) AS DECIMAL(30,2)) AS total_open_interest,
       CAST(sum(m.liquidity_dollars) AS DECIMAL(30,4)) AS total_liquidity,
       CAST(avg(m.last_price_dollars) AS DOUBLE) AS avg_price,
       count(*)::BIGINT AS market_count,
       count(*) FILTER (WHERE m.status = 'active')::BIGINT AS active_market_count
FROM markets m LEFT JOIN series s ON m.event_ticker = s.ticker GROUP BY s.category
"""

TRADE_METRICS = CURRENT_TABLES + """
SELECT s.category, count(*)::BIGINT AS trade_count, CAST(sum(t.count_fp) AS DECIMAL(30,2)) AS total_contracts,
       CAST(avg(t.yes_price_dollars) AS DOUBLE) AS avg_yes_price, CAST(avg(t.no_price_dollars) AS DOUBLE) AS avg_no_price
FROM trades t LEFT JOIN markets m ON t.ticker = m.ticker LEFT JOIN series s ON m.event_ticker = s.ticker
GROUP BY s.category
"""

CROSS_GRAIN_METRICS = CURRENT_TABLES + """,
mk AS (SELECT s.category, CAST(sum(m.volume_fp) AS DECIMAL(30,2)) AS total_volume, count(*)::BIGINT AS market_count
       FROM markets m LEFT JOIN series s ON m.event_ticker = s.ticker GROUP BY s.category),
tr AS (SELECT s.category, count(*)::BIGINT AS trade_count, CAST(sum(t.count_fp) AS DECIMAL(30,2)) AS total_contracts
       FROM trades t LEFT JOIN markets m ON t.ticker = m.ticker LEFT JOIN series s ON m.event_ticker = s.ticker
       GROUP BY s.category)
SELECT coalesce(mk.category, tr.category) AS category, mk.total_volume, coalesce(mk.market_count, 0) AS market_count,
       coalesce(tr.trade_count, 0) AS trade_count, tr.total_contracts
FROM mk FULL OUTER JOIN tr ON mk.category IS NOT DISTINCT FROM tr.category
"""

GOVERNED_MARKETS_ANALYST = """
SELECT ticker, event_ticker, title, status, market_type, result, yes_sub_title, no_sub_title, expiration_value,
       strike_type, rules_primary, close_time, expiration_time, expected_expiration_time, open_time, created_time,
       updated_time, round(last_price_dollars, 1) AS last_price_dollars, round(yes_bid_dollars, 1) AS yes_bid_dollars,
       round(yes_ask_dollars, 1) AS yes_ask_dollars, round(no_bid_dollars, 1) AS no_bid_dollars,
       round(no_ask_dollars, 1) AS no_ask_dollars, round(notional_value_dollars, 1) AS notional_value_dollars,
       volume_fp, volume_24h_fp, open_interest_fp, round(liquidity_dollars, 1) AS liquidity_dollars, can_close_early,
       ingested_at, CAST(NULL AS VARCHAR) AS record_metadata
FROM market_history
"""

MASKED_PREVIEW_ANALYST = f"""
SELECT ticker, round(last_price_dollars, 1) AS last_price_dollars, round(yes_bid_dollars, 1) AS yes_bid_dollars,
       volume_24h_fp
FROM ({CURRENT_MARKETS_FROM_HISTORY}) WHERE last_price_dollars IS NOT NULL ORDER BY ticker LIMIT 5
"""

VALIDATE_HISTORY = f"""
WITH cols AS (
  SELECT table_name, count(*)::BIGINT AS n FROM information_schema.columns
  WHERE table_name IN ('series_history', 'market_history', 'trade_history') GROUP BY table_name
),
rows AS (
  SELECT 'columns' AS "check", 'series' AS table_name,
         CASE WHEN (SELECT n FROM cols WHERE table_name = 'series_history') >= 10 THEN 'PASS' ELSE 'FAIL' END AS status,
         (SELECT n FROM cols WHERE table_name = 'series_history') AS observed
  UNION ALL SELECT 'columns', 'markets',
         CASE WHEN (SELECT n FROM cols WHERE table_name = 'market_history') >= 28 THEN 'PASS' ELSE 'FAIL' END,
         (SELECT n FROM cols WHERE table_name = 'market_history')
  UNION ALL SELECT 'columns', 'trades',
         CASE WHEN (SELECT n FROM cols WHERE table_name = 'trade_history') >= 7 THEN 'PASS' ELSE 'FAIL' END,
         (SELECT n FROM cols WHERE table_name = 'trade_history')
  UNION ALL SELECT 'not_null_ticker', tbl, CASE WHEN n_rows = 0 THEN 'SKIP' WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END,
         CASE WHEN n_rows > 0 THEN n END
  FROM (SELECT 'series' AS tbl, count(*) FILTER (WHERE ticker IS NULL) AS n, count(*) AS n_rows FROM series_history
        UNION ALL SELECT 'markets', count(*) FILTER (WHERE ticker IS NULL), count(*) FROM market_history
        UNION ALL SELECT 'trades', count(*) FILTER (WHERE ticker IS NULL), count(*) FROM trade_history)
  UNION ALL SELECT 'non_negative', tbl, CASE WHEN n_rows = 0 THEN 'SKIP' WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END,
         CASE WHEN n_rows > 0 THEN n END
  FROM (SELECT 'markets' AS tbl, count(*) FILTER (WHERE last_price_dollars < 0) AS n, count(*) AS n_rows
        FROM market_history
        UNION ALL SELECT 'trades', count(*) FILTER (WHERE yes_price_dollars < 0 OR no_price_dollars < 0), count(*)
        FROM trade_history)
  UNION ALL SELECT 'freshness', tbl,
         CASE WHEN n_rows = 0 THEN 'SKIP' WHEN last > {AS_OF} - INTERVAL 24 HOUR THEN 'PASS' ELSE 'WARN' END,
         CASE WHEN n_rows > 0 THEN CAST(round((epoch_us({AS_OF}) - epoch_us(last)) / 1000000.0) AS BIGINT) END
  FROM (SELECT 'markets' AS tbl, max(ingested_at) AS last, count(*) AS n_rows FROM market_history
        UNION ALL SELECT 'trades', max(ingested_at), count(*) FROM trade_history)
)
SELECT "check", table_name, status, observed::BIGINT AS observed FROM rows
UNION ALL SELECT 'summary', NULL, CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END,
                 count(*) FILTER (WHERE status = 'FAIL')::BIGINT FROM rows
"""

RECENT_RUNS = f"""
WITH {RUN_LOG_CTES}
SELECT endpoint, records_fetched, records_upserted, status, CAST(duration_ms AS VARCHAR) || 'ms' AS duration,
       strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS started
FROM log WHERE started_at > {AS_OF} - INTERVAL 24 HOUR ORDER BY started_at DESC, log_id DESC LIMIT 20
"""

ABORT_RUNNING = f"""
WITH {RUN_LOG_CTES}
SELECT log_id, endpoint, records_fetched, records_upserted, started_at,
       CASE WHEN status = 'running' THEN {AS_OF} ELSE completed_at END AS completed_at,
       CASE WHEN status = 'running' THEN 'error' ELSE status END AS status,
       CASE WHEN status = 'running' THEN 'Pipeline stopped by manage.sh' ELSE error_message END AS error_message,
       duration_ms
FROM log
"""

# The message log as text: bytes decoded as UTF-8, nothing dropped.
SCAN_MESSAGES = """
SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS "value"
FROM feed_messages
"""

# Tag and sports messages that decode: a JSON object whose required keys are
# present and not null. ingested_at is the write time and is not stated.
_DECODED_TEXT = """
WITH m AS (SELECT "partition", "offset", decode("value") AS v FROM feed_messages WHERE topic = '{topic}')
SELECT {fields}, v AS record_metadata, "partition", "offset"
FROM m
WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND {required}
"""


def _decoded_text(topic: str, fields, required) -> str:
    return _DECODED_TEXT.format(
        topic=topic,
        fields=", ".join(f"json_extract_string(v, '$.{f}') AS {f}" for f in fields),
        required=" AND ".join(f"coalesce(json_type(v, '$.{f}'), 'NULL') <> 'NULL'" for f in required),
    )


DECODE_TAGS = _decoded_text("feed-tags", ("category", "tag"), ("category", "tag"))
DECODE_SPORTS = _decoded_text("feed-sports", ("sport", "scope", "competition"), ("sport", "scope"))

# Direct-stream history of tag documents: every landed copy, one row per list
# entry. ingested_at is the write time and is not stated.
HISTORY_TAGS = """
WITH d AS (
  SELECT poll_id, json_extract(body, '$.tags_by_categories') AS m
  FROM landed_pages WHERE endpoint = 'tags' AND json_valid(body)
),
e AS (SELECT poll_id, unnest(map_entries(CAST(m AS MAP(VARCHAR, JSON)))) AS kv FROM d WHERE json_type(m) = 'OBJECT'),
l AS (SELECT poll_id, kv.key AS category, unnest(CAST(kv.value AS JSON[])) AS t FROM e WHERE json_type(kv.value) = 'ARRAY')
SELECT category, t ->> '$' AS tag, json_object('category', category, 'tag', t ->> '$') AS record_metadata, poll_id
FROM l
"""

# Direct-stream history of sports documents: sport-level scopes with competition
# "", then each competition's scopes. ingested_at is the write time and is not stated.
HISTORY_SPORTS = """
WITH d AS (
  SELECT poll_id, json_extract(body, '$.filters_by_sports') AS m
  FROM landed_pages WHERE endpoint = 'sports' AND json_valid(body)
),
s AS (
  SELECT poll_id, kv.key AS sport, kv.value AS v
  FROM (SELECT poll_id, unnest(map_entries(CAST(m AS MAP(VARCHAR, JSON)))) AS kv FROM d WHERE json_type(m) = 'OBJECT')
),
top AS (
  SELECT poll_id, sport, unnest(CAST(json_extract(v, '$.scopes') AS JSON[])) AS sc, '' AS competition
  FROM s WHERE json_type(v, '$.scopes') = 'ARRAY'
),
comps AS (
  SELECT poll_id, sport, unnest(map_entries(CAST(json_extract(v, '$.competitions') AS MAP(VARCHAR, JSON)))) AS c
  FROM s WHERE json_type(v, '$.competitions') = 'OBJECT'
),
nested AS (
  SELECT poll_id, sport, unnest(CAST(json_extract(c.value, '$.scopes') AS JSON[])) AS sc, c.key AS competition
  FROM comps WHERE json_type(c.value, '$.scopes') = 'ARRAY'
),
allrows AS (SELECT * FROM top UNION ALL SELECT * FROM nested)
SELECT sport, sc ->> '$' AS scope, competition,
       json_object('sport', sport, 'scope', sc ->> '$', 'competition', competition) AS record_metadata, poll_id
FROM allrows
"""

def _final_select(sql: str) -> str:
    """The final SELECT of a query stated over the CURRENT_TABLES common table expressions."""
    if not sql.startswith(CURRENT_TABLES):
        raise ValueError("not a query over the current tables")
    return sql[len(CURRENT_TABLES):]


# The verdict rows of the current-table suite: every declared column of series,
# markets and trades is stored with its declared type (a PASS row with its NULL
# count), then the row checks, the key checks and run health.
_VERDICT_ROWS = f"""
, contract AS (
  SELECT 'contract' AS "check", 'series' AS table_name, 'PASS' AS status, n AS observed, col AS detail
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM series) ON COLUMNS(*) INTO NAME col VALUE n)
  UNION ALL SELECT 'contract', 'markets', 'PASS', n, col
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM markets) ON COLUMNS(*) INTO NAME col VALUE n)
  UNION ALL SELECT 'contract', 'trades', 'PASS', n, col
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM trades) ON COLUMNS(*) INTO NAME col VALUE n)
),
verdicts AS (
  SELECT * FROM contract
  UNION ALL SELECT * FROM ({_final_select(CHECK_NON_EMPTY)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_UNIQUE_KEYS)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_NOT_NULL)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_NON_NEGATIVE)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_PRICE_PARITY)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_STATUS_DOMAIN)})
  UNION ALL SELECT * FROM ({_final_select(CHECK_FRESHNESS)})
  UNION ALL SELECT * FROM ({CHECK_RUN_HEALTH})
)
"""

VALIDATE_CURRENT_VERDICTS = CURRENT_TABLES + _VERDICT_ROWS + """
SELECT * FROM verdicts
"""

# The suite tallied, with the orphan trade tickers beside; only failures fail it.
VALIDATE_CURRENT = CURRENT_TABLES + _VERDICT_ROWS + f"""
, tally AS (
  SELECT count(*) FILTER (WHERE status = 'PASS')::BIGINT AS passed, count(*) FILTER (WHERE status = 'WARN')::BIGINT AS warned,
         count(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed
  FROM verdicts
)
SELECT passed, warned, failed, o.orphan_tickers, CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END AS suite_status
FROM tally, ({_final_select(ORPHAN_TRADES)}) AS o
"""


# Strict decoding of market and trade messages: a JSON object with its required
# keys present and not null, and every present non-null field castable; anything
# else is a dead letter. ingested_at is the write time and is not stated.
MARKET_FIELDS = {
    "text": ["ticker", "event_ticker", "title", "status", "market_type", "result", "yes_sub_title", "no_sub_title",
             "expiration_value", "strike_type", "rules_primary"],
    "time": ["close_time", "expiration_time", "expected_expiration_time", "open_time", "created_time", "updated_time"],
    "double": ["last_price_dollars", "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars", "no_ask_dollars",
               "notional_value_dollars", "volume_fp", "volume_24h_fp", "open_interest_fp", "liquidity_dollars"],
    "boolean": ["can_close_early"],
}
TRADE_FIELDS = {
    "text": ["trade_id", "ticker", "taker_side"],
    "double": ["yes_price_dollars", "no_price_dollars", "count_fp"],
    "time": ["created_time"],
}


SERIES_FIELDS = {
    "text": ["ticker", "title", "category", "frequency", "fee_type", "contract_url"],
    "json": ["tags", "settlement_sources"],
    "int": ["fee_multiplier"],
    "time": ["last_updated_ts"],
}
SERIES_ORDER = ["ticker", "title", "category", "frequency", "tags", "fee_type", "fee_multiplier", "contract_url",
                "settlement_sources", "last_updated_ts"]
MARKET_ORDER = MARKET_FIELDS["text"] + MARKET_FIELDS["time"] + MARKET_FIELDS["double"] + MARKET_FIELDS["boolean"]
TRADE_ORDER = ["trade_id", "ticker", "taker_side", "yes_price_dollars", "no_price_dollars", "count_fp", "created_time"]

# topic -> (field order, field kinds, required fields)
DECODE_SPECS = {
    "feed-series": (SERIES_ORDER, SERIES_FIELDS, ("ticker", "title")),
    "feed-markets": (MARKET_ORDER, MARKET_FIELDS, ("ticker",)),
    "feed-trades": (TRADE_ORDER, TRADE_FIELDS, ("trade_id", "ticker", "created_time")),
    "feed-tags": (["category", "tag"], {"text": ["category", "tag"]}, ("category", "tag")),
    "feed-sports": (["sport", "scope", "competition"], {"text": ["sport", "scope", "competition"]}, ("sport", "scope")),
}


def _field_sql(f: str, kind: str):
    """(value expression, cast-failure condition or None) of one field of message ``v``."""
    txt = f"(v->>'$.{f}')"
    if kind == "text":
        return f"{txt} AS {f}", None
    if kind == "double":
        return f"TRY_CAST({txt} AS DOUBLE) AS {f}", f"({txt} IS NOT NULL AND TRY_CAST({txt} AS DOUBLE) IS NULL)"
    if kind == "time":
        return f"TRY_CAST({txt} AS TIMESTAMPTZ) AS {f}", f"({txt} IS NOT NULL AND TRY_CAST({txt} AS TIMESTAMPTZ) IS NULL)"
    if kind == "int":
        val = f"TRY_CAST(round(TRY_CAST(nullif({txt}, '') AS DECIMAL(38,9)), 0) AS INTEGER)"
        return f"{val} AS {f}", f"({txt} IS NOT NULL AND {val} IS NULL)"
    if kind == "json":
        return f"CASE WHEN coalesce(json_type(v, '$.{f}'), 'NULL') <> 'NULL' THEN CAST(v->'$.{f}' AS VARCHAR) END AS {f}", None
    return (f"CASE WHEN json_type(v, '$.{f}') = 'BOOLEAN' THEN {txt}::BOOLEAN END AS {f}",
            f"coalesce(json_type(v, '$.{f}') NOT IN ('BOOLEAN', 'NULL'), false)")


def _decode_reason(topic: str) -> str:
    """Why a message of ``topic`` does not decode, or NULL; the first failing rule wins."""
    order, kinds, required = DECODE_SPECS[topic]
    kind_of = {f: k for k, fs in kinds.items() for f in fs}
    whens = ["WHEN \"value\" IS NULL THEN 'null value'",
             "WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not a JSON object'"]
    whens += [f"WHEN coalesce(json_type(v, '$.{f}'), 'NULL') = 'NULL' THEN 'missing {f}'" for f in required]
    for f in order:
        bad = _field_sql(f, kind_of[f])[1]
        if bad:
            whens.append(f"WHEN {bad} THEN 'bad {f}'")
    return "CASE " + " ".join(whens) + " END"


def _strict_decode(topic: str) -> str:
    order, kinds, _ = DECODE_SPECS[topic]
    kind_of = {f: k for k, fs in kinds.items() for f in fs}
    values = ", ".join(_field_sql(f, kind_of[f])[0] for f in order)
    return f"""
WITH m AS (SELECT "partition", "offset", "value", decode("value") AS v FROM feed_messages WHERE topic = '{topic}')
SELECT {values}, v AS record_metadata, "partition", "offset" FROM m WHERE ({_decode_reason(topic)}) IS NULL
"""


DECODE_SERIES = _strict_decode("feed-series")
DECODE_MARKETS = _strict_decode("feed-markets")
DECODE_TRADES = _strict_decode("feed-trades")

# Every message that its topic's decode rejects, or whose topic is none of the five.
DEAD_LETTERS = "\nUNION ALL\n".join(
    [f"""SELECT * FROM (SELECT topic, "partition", "offset", decode("value") AS "value", reason FROM (
  SELECT *, {_decode_reason(t)} AS reason FROM (SELECT *, decode("value") AS v FROM feed_messages WHERE topic = '{t}'))
  WHERE reason IS NOT NULL)""" for t in DECODE_SPECS]
    + [f"""SELECT topic, "partition", "offset", decode("value") AS "value", 'unknown topic' AS reason FROM feed_messages
  WHERE topic IS NULL OR topic NOT IN ({", ".join(f"'{t}'" for t in DECODE_SPECS)})"""]
)

# Direct-stream history rows of every landed series, market and trade record,
# copies included and no page cutoff, typed leniently: a number that is null, ""
# or not numeric is NULL, and an absent key text is "". Series with a JSON-null
# ticker or title and trades without an ISO-8601 created_time are not written.
# ingested_at is the write time and is not stated.
_EMPTY_WHEN_ABSENT = {"series": ("ticker", "title"), "markets": ("ticker",), "trades": ("trade_id", "ticker")}


def _lenient_sql(entity: str, f: str, kind: str) -> str:
    txt = f"(r->>'$.{f}')"
    if kind == "text":
        if f in _EMPTY_WHEN_ABSENT[entity]:
            return f"CASE WHEN json_type(r, '$.{f}') IS NULL THEN '' ELSE {txt} END AS {f}"
        return f"{txt} AS {f}"
    if kind == "double":
        return f"TRY_CAST(nullif({txt}, '') AS DOUBLE) AS {f}"
    if kind == "time":
        return f"TRY_CAST({txt} AS TIMESTAMPTZ) AS {f}"
    if kind == "int":
        return f"TRY_CAST({txt} AS INTEGER) AS {f}"
    if kind == "json":
        return (f"CASE WHEN json_type(r, '$.{f}') = 'ARRAY' AND json_array_length(r, '$.{f}') > 0 "
                f"THEN CAST(r->'$.{f}' AS VARCHAR) END AS {f}")
    return f"TRY_CAST({txt} AS BOOLEAN) AS {f}"


def _history_records(entity: str, order, kinds: dict, arrival: str, where: str) -> str:
    kind_of = {f: k for k, fs in kinds.items() for f in fs}
    values = ", ".join(_lenient_sql(entity, f, kind_of[f]) for f in order)
    page_no = "page_no, " if "page_no" in arrival else ""
    return f"""
WITH p AS (
  SELECT poll_id, {page_no}CAST(json_extract(body, '$.{entity}') AS JSON[]) AS arr FROM landed_pages
  WHERE endpoint = '{entity}' AND json_valid(body) AND json_type(body, '$.{entity}') = 'ARRAY'
),
recs AS (SELECT poll_id, {page_no}unnest(arr) AS r, unnest(range(len(arr))) AS pos FROM p)
SELECT {values}, CAST(r AS VARCHAR) AS record_metadata, {arrival} FROM recs WHERE {where}
"""


HISTORY_SERIES = _history_records(
    "series", SERIES_ORDER, SERIES_FIELDS, "poll_id, pos",
    "coalesce(json_type(r, '$.ticker') <> 'NULL', true) AND coalesce(json_type(r, '$.title') <> 'NULL', true)",
)
HISTORY_MARKETS = _history_records("markets", MARKET_ORDER, MARKET_FIELDS, "poll_id, page_no, pos", "true")
HISTORY_TRADES = _history_records(
    "trades", TRADE_ORDER, TRADE_FIELDS, "poll_id, page_no, pos",
    "TRY_CAST(r->>'$.created_time' AS TIMESTAMPTZ) IS NOT NULL",
)


# Records of the kept market and trade pages, one per array element.
SCAN_PAGES = CURRENT_TABLES + """
SELECT endpoint, poll_id, page_no::INTEGER AS page_no, pos::INTEGER AS pos, CAST(r AS VARCHAR) AS record FROM recs
"""

# Unpaged documents of page 1: series elements, and the tags or sports map whole
# ({} when the key is absent).
SCAN_DOCUMENTS = CURRENT_TABLES + """
SELECT 'series' AS endpoint, poll_id, pos::INTEGER AS pos, CAST(r AS VARCHAR) AS record FROM series_recs
UNION ALL
SELECT endpoint, poll_id, 0,
       coalesce(CAST(json_extract(body, CASE endpoint WHEN 'tags' THEN '$.tags_by_categories' ELSE '$.filters_by_sports' END)
                AS VARCHAR), '{}')
FROM pages WHERE endpoint IN ('tags', 'sports') AND page_no = 1 AND json_valid(body)
"""

# Rejected trade records with their rule names and the raw record.
QUARANTINE_TRADES = CURRENT_TABLES + """
SELECT 'trades' AS endpoint, t.poll_id, t.page_no::INTEGER AS page_no, t.pos::INTEGER AS pos,
       list_filter([CASE WHEN t.bad_boolean THEN 'bad_boolean' END, CASE WHEN t.bad_number THEN 'bad_number' END,
                    CASE WHEN t.bad_time THEN 'bad_time' END, CASE WHEN t.missing_key THEN 'missing_key' END,
                    CASE WHEN t.missing_required THEN 'missing_required' END], lambda x: x IS NOT NULL) AS reasons,
       CAST(recs.r AS VARCHAR) AS record
FROM t JOIN recs ON recs.endpoint = 'trades' AND recs.poll_id = t.poll_id AND recs.page_no = t.page_no AND recs.pos = t.pos
WHERE t.rejected
"""


# Current sports filters on every column but filter_id, whose values are open
# (the test checks that they are unique and stable instead).
INGEST_SPORTS_CURRENT_BUT_ID = CURRENT_TABLES + "SELECT sport, scope, competition, ingested_at FROM sports_filters"


# Declared columns of the current tables with their types, as Spark names them.
DECLARED_COLUMNS = {
    "series": [("ticker", "string"), ("title", "string"), ("category", "string"), ("frequency", "string"),
               ("tags", "array<string>"), ("fee_type", "string"), ("fee_multiplier", "int"),
               ("contract_url", "string"), ("settlement_sources", "string"), ("last_updated_ts", "timestamp"),
               ("ingested_at", "timestamp")],
    "markets": [(f, "string") for f in MARKET_FIELDS["text"]]
    + [(f, "timestamp") for f in MARKET_FIELDS["time"]]
    + [(f, "decimal(10,4)") for f in ["last_price_dollars", "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars",
                                      "no_ask_dollars", "notional_value_dollars"]]
    + [(f, "decimal(20,2)") for f in ["volume_fp", "volume_24h_fp", "open_interest_fp"]]
    + [("liquidity_dollars", "decimal(20,4)"), ("can_close_early", "boolean"), ("ingested_at", "timestamp")],
    "trades": [("trade_id", "string"), ("ticker", "string"), ("taker_side", "string"),
               ("yes_price_dollars", "decimal(10,4)"), ("no_price_dollars", "decimal(10,4)"),
               ("count_fp", "decimal(20,2)"), ("created_time", "timestamp"), ("ingested_at", "timestamp")],
}

# Per declared column: present with its declared type (the stored tables are
# typed by the ingest), and its NULL count.
CHECK_CONTRACT = CURRENT_TABLES + """
, declared(table_name, column_name, declared_type) AS (VALUES {values}),
nulls AS (
  SELECT 'series' AS table_name, col, n
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM series) ON COLUMNS(*) INTO NAME col VALUE n)
  UNION ALL SELECT 'markets', col, n
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM markets) ON COLUMNS(*) INTO NAME col VALUE n)
  UNION ALL SELECT 'trades', col, n
  FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL)::BIGINT FROM trades) ON COLUMNS(*) INTO NAME col VALUE n)
)
SELECT d.table_name, d.column_name, d.declared_type, n.n IS NOT NULL AS present, n.n IS NOT NULL AS type_ok,
       n.n AS null_count, CASE WHEN n.n IS NOT NULL THEN 'PASS' ELSE 'FAIL' END AS status
FROM declared d LEFT JOIN nulls n ON n.table_name = d.table_name AND n.col = d.column_name
""".format(values=", ".join(f"('{t}', '{c}', '{ty}')" for t, cols in DECLARED_COLUMNS.items() for c, ty in cols))


# The masking policy in force on each governed column of the history tables:
# tags give price_mask (market_data) and trade_id_mask (pii_data); the volume
# columns' own policy overrides the tag. Only columns the table has are listed.
POLICY_REFERENCES = """
WITH governed(table_name, column_name, policy, source) AS (VALUES
  ('market_history', 'last_price_dollars', 'price_mask', 'tag'),
  ('market_history', 'yes_bid_dollars', 'price_mask', 'tag'),
  ('market_history', 'yes_ask_dollars', 'price_mask', 'tag'),
  ('market_history', 'no_bid_dollars', 'price_mask', 'tag'),
  ('market_history', 'no_ask_dollars', 'price_mask', 'tag'),
  ('market_history', 'liquidity_dollars', 'price_mask', 'tag'),
  ('market_history', 'notional_value_dollars', 'price_mask', 'tag'),
  ('market_history', 'volume_fp', 'volume_mask', 'column'),
  ('market_history', 'volume_24h_fp', 'volume_mask', 'column'),
  ('market_history', 'open_interest_fp', 'volume_mask', 'column'),
  ('trade_history', 'yes_price_dollars', 'price_mask', 'tag'),
  ('trade_history', 'no_price_dollars', 'price_mask', 'tag'),
  ('trade_history', 'count_fp', 'price_mask', 'tag'),
  ('trade_history', 'trade_id', 'trade_id_mask', 'tag'))
SELECT g.* FROM governed g
JOIN information_schema.columns c ON c.table_name = g.table_name AND c.column_name = g.column_name
"""


# Query name -> reference SQL for every column but ingested_at, the write time.
BY_QUERY_BUT_WRITE_TIME = {
    "decode_tags": DECODE_TAGS,
    "decode_sports": DECODE_SPORTS,
    "history_tags": HISTORY_TAGS,
    "history_sports": HISTORY_SPORTS,
    "decode_series": DECODE_SERIES,
    "decode_markets": DECODE_MARKETS,
    "decode_trades": DECODE_TRADES,
    "history_series": HISTORY_SERIES,
    "history_markets": HISTORY_MARKETS,
    "history_trades": HISTORY_TRADES,
}


# Query name -> its reference SQL.
BY_QUERY = {
    "page_cutoff": PAGE_CUTOFF,
    "enforce_constraints": ENFORCE_CONSTRAINTS,
    "ingest_series_current": INGEST_SERIES_CURRENT,
    "ingest_markets_current": INGEST_MARKETS_CURRENT,
    "ingest_trades_current": INGEST_TRADES_CURRENT,
    "ingest_tags_current": INGEST_TAGS_CURRENT,
    "ingest_summary": INGEST_SUMMARY,
    "check_non_empty": CHECK_NON_EMPTY,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "check_non_negative": CHECK_NON_NEGATIVE,
    "check_status_domain": CHECK_STATUS_DOMAIN,
    "check_freshness": CHECK_FRESHNESS,
    "freshness_current": FRESHNESS_CURRENT,
    "table_row_counts": TABLE_ROW_COUNTS,
    "series_listing": SERIES_LISTING,
    "active_markets_board": ACTIVE_MARKETS_BOARD,
    "trade_tape": TRADE_TAPE,
    "semantic_facts": SEMANTIC_FACTS,
    "semantic_dimensions": SEMANTIC_DIMENSIONS,
    "market_metrics": MARKET_METRICS,
    "trade_metrics": TRADE_METRICS,
    "cross_grain_metrics": CROSS_GRAIN_METRICS,
    "governed_markets": GOVERNED_MARKETS_ANALYST,
    "mask_ticker": GOVERNED_MARKETS_ANALYST,
    "masked_preview": MASKED_PREVIEW_ANALYST,
    "governed_volume_by_category": VOLUME_BY_CATEGORY_HISTORY,
    "validate_history": VALIDATE_HISTORY,
    "recent_runs": RECENT_RUNS,
    "abort_running": ABORT_RUNNING,
    "volume_by_category": VOLUME_BY_CATEGORY,
    "status_distribution": STATUS_DISTRIBUTION,
    "taker_side_volume": TAKER_SIDE_VOLUME,
    "series_by_category": SERIES_BY_CATEGORY,
    "top_markets_by_volume": TOP_MARKETS_BY_VOLUME,
    "recent_trades": RECENT_TRADES,
    "spread_analysis": SPREAD_ANALYSIS,
    "orphan_trades": ORPHAN_TRADES,
    "trades_today": TRADES_TODAY,
    "check_price_parity": CHECK_PRICE_PARITY,
    "current_markets_from_history": CURRENT_MARKETS_FROM_HISTORY,
    "current_series_from_history": CURRENT_SERIES_FROM_HISTORY,
    "current_trades_from_history": CURRENT_TRADES_FROM_HISTORY,
    "volume_by_category_history": VOLUME_BY_CATEGORY_HISTORY,
    "freshness_history": FRESHNESS_HISTORY,
    "governed_trades": GOVERNED_TRADES_ANALYST,
    "topic_counts": TOPIC_COUNTS,
    "run_log": RUN_LOG,
    "check_run_health": CHECK_RUN_HEALTH,
    "expire_runs": EXPIRE_RUNS,
    "run_history": RUN_HISTORY,
    "scan_messages": SCAN_MESSAGES,
    "validate_current": VALIDATE_CURRENT,
    "validate_current_verdicts": VALIDATE_CURRENT_VERDICTS,
    "dead_letters": DEAD_LETTERS,
    "scan_pages": SCAN_PAGES,
    "scan_documents": SCAN_DOCUMENTS,
    "quarantine": QUARANTINE_TRADES,
    "check_contract": CHECK_CONTRACT,
    "policy_references": POLICY_REFERENCES,
}
