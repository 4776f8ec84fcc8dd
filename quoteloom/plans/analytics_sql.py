"""Reference SQL of the analytics jobs (DuckDB dialect, input tables as views under their names)."""

from __future__ import annotations

from quoteloom.plans.ticks import SYMBOL_UNIVERSE_SQL

WEB = "'interactive_brokers_web_api_realtime_stream'"

_MINUTES = """
ticks AS (
  SELECT * FROM tick_store QUALIFY row_number() OVER (PARTITION BY event_ref ORDER BY ingestion_time, seq) = 1
), minutes AS (
  SELECT source_system_name, symbol_code, epoch_us(tick_time) // 60000000 AS m, last(price ORDER BY tick_time, seq) AS close
  FROM ticks GROUP BY ALL
), returns AS (
  SELECT b.*, a.close AS prev_close, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS ret
  FROM minutes b JOIN minutes a USING (source_system_name, symbol_code) WHERE b.m = a.m + 1
)"""

MINUTE_RETURNS_SQL = f"""
WITH {_MINUTES}
SELECT source_system_name, symbol_code, make_timestamptz(m * 60000000) AS bar_start_time, close, prev_close, ret FROM returns
"""

CONTRACT_CORRELATIONS_SQL = f"""
WITH {_MINUTES}
SELECT a.source_system_name AS source_a, a.symbol_code AS symbol_a, b.source_system_name AS source_b,
       b.symbol_code AS symbol_b, count(*) AS n_obs,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b USING (m)
WHERE (a.source_system_name, a.symbol_code) < (b.source_system_name, b.symbol_code)
  AND a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ROLLING_REGRESSION_SQL = f"""
WITH {_MINUTES}, aligned AS (
  SELECT r.source_system_name, r.symbol_code, r.m, r.ret AS y, x.ret AS x,
         row_number() OVER (PARTITION BY r.source_system_name, r.symbol_code ORDER BY r.m) AS i
  FROM returns r JOIN returns x USING (m)
  WHERE x.source_system_name = {WEB} AND x.symbol_code = 'CLG30' AND r.ret IS NOT NULL AND x.ret IS NOT NULL
    AND (r.source_system_name <> x.source_system_name OR r.symbol_code <> x.symbol_code)
)
SELECT e.source_system_name, e.symbol_code, CAST(w AS INTEGER) AS "window", make_timestamptz(e.m * 60000000) AS bar_start_time,
       CASE WHEN min(a.x) < max(a.x) THEN covar_pop(a.y, a.x) / var_pop(a.x) END AS slope,
       avg(a.y) - slope * avg(a.x) AS intercept
FROM (VALUES (30), (60), (240)) v(w), aligned e JOIN aligned a
  ON a.source_system_name = e.source_system_name AND a.symbol_code = e.symbol_code AND a.i BETWEEN e.i - w + 1 AND e.i
WHERE e.i >= w
GROUP BY e.source_system_name, e.symbol_code, w, e.m
"""

SYNTHETIC_INDEX_SQL = f"""
WITH {_MINUTES}, members(symbol_code, weight) AS (VALUES ('CLG30', 0.4), ('CLH30', 0.2), ('NGG30', 0.3), ('NGH30', 0.1)),
bars AS (SELECT * FROM minutes JOIN members USING (symbol_code) WHERE source_system_name = {WEB}),
range_of AS (
  SELECT max(first) AS first, max(last) AS last
  FROM (SELECT min(m) AS first, max(m) AS last FROM bars GROUP BY symbol_code) HAVING count(*) = 4
), grid AS (SELECT unnest(generate_series(first, last)) AS m FROM range_of)
SELECT make_timestamptz(g.m * 60000000) AS bar_start_time, sum(b.weight * b.close) AS index_value,
       CAST(count(*) FILTER (WHERE b.m = g.m) AS INTEGER) AS fresh_members
FROM (SELECT * FROM grid, members) g ASOF JOIN bars b ON b.symbol_code = g.symbol_code AND b.m <= g.m
GROUP BY g.m
"""

CROSS_SECTIONAL_FACTORS_SQL = f"""
WITH {_MINUTES}, listed AS (
  SELECT root || CASE WHEN CAST(substr(expiry, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                      THEN substr('FGHJKMNQUVXZ', CAST(substr(expiry, 5, 2) AS INTEGER), 1) ELSE '' END
              || substr(expiry, 3, 2) AS symbol_code, first(expiry ORDER BY seq) AS expiry
  FROM contract_listings WHERE regexp_full_match(expiry, '[0-9]{{8}}') GROUP BY 1
), points AS (
  SELECT substr(symbol_code, 1, 2) AS root, m, ret AS y,
         date_diff('day', CAST(make_timestamp(m * 60000000) AS DATE), CAST(try_strptime(expiry, '%Y%m%d') AS DATE)) AS x
  FROM returns JOIN listed USING (symbol_code) WHERE ret IS NOT NULL AND try_strptime(expiry, '%Y%m%d') IS NOT NULL
)
SELECT root, make_timestamptz(m * 60000000) AS bar_start_time, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS slope, avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE corr(x, y) ** 2 END AS r2
FROM points GROUP BY root, m HAVING count(*) >= 3
"""

TICK_BANDS_SQL = f"""
WITH {_MINUTES}, framed AS (
  SELECT seq, event_ref, count(*) OVER f AS n, avg(price) OVER f AS mid, stddev_pop(price) OVER f AS sd FROM ticks
  WINDOW f AS (PARTITION BY source_system_name, symbol_code ORDER BY tick_time, seq ROWS 29 PRECEDING)
)
SELECT seq, event_ref, 'bollinger_' || name AS indicator_name, mid + k * sd AS indicator_value
FROM framed, (VALUES ('mid', 0), ('upper', 2), ('lower', -2)) v(name, k) WHERE n = 30
"""

CALENDAR_SPREADS_SQL = f"""
WITH {_MINUTES}, universe AS ({SYMBOL_UNIVERSE_SQL}), codes AS (
  SELECT root, symbol_code, row_number() OVER (PARTITION BY root ORDER BY CAST(expiry AS BIGINT)) AS place FROM (
    SELECT * FROM universe QUALIFY row_number() OVER (PARTITION BY root, CAST(expiry AS BIGINT) ORDER BY front_rank) = 1)
)
SELECT f.root, make_timestamptz(a.m * 60000000) AS bar_start_time, f.symbol_code AS front_symbol,
       s.symbol_code AS second_symbol, a.close AS front_close, b.close AS second_close, a.close - b.close AS spread
FROM codes f JOIN codes s ON s.root = f.root AND f.place = 1 AND s.place = 2
JOIN minutes a ON a.symbol_code = f.symbol_code AND a.source_system_name = {WEB}
JOIN minutes b ON b.symbol_code = s.symbol_code AND b.source_system_name = {WEB} AND b.m = a.m
"""

# ``releases`` holds the source, code and time of every macro release.
RELEASE_WINDOWS_SQL = f"""
WITH {_MINUTES}
SELECT r.source_system_name AS release_source, release_code, release_time, event_ref, seq, t.source_system_name, symbol_code,
       tick_time, price, size, CAST(floor((epoch_us(tick_time) - epoch_us(release_time)) / 1000) AS BIGINT) AS offset_ms
FROM releases r JOIN ticks t ON epoch_us(tick_time) - epoch_us(release_time) BETWEEN -300000000 AND 900000000
WHERE list_contains(CASE WHEN starts_with(release_code, 'ESO-') THEN ['CL', 'HO', 'RB'] WHEN starts_with(release_code, 'GSA-')
                    THEN ['NG'] ELSE ['CL', 'NG'] END, substr(symbol_code, 1, 2))
"""

RELEASE_REACTION_SQL = f"""
WITH windows AS ({RELEASE_WINDOWS_SQL})
SELECT release_source, release_code, release_time, source_system_name, symbol_code,
       last(price ORDER BY tick_time, seq) FILTER (WHERE offset_ms < 0) AS price_before,
       last(price ORDER BY tick_time, seq) AS price_after, price_after - price_before AS move,
       count(*) FILTER (WHERE offset_ms >= 0) AS ticks_after
FROM windows GROUP BY 1, 2, 3, 4, 5 HAVING count(*) FILTER (WHERE offset_ms < 0) > 0 AND ticks_after > 0
"""

# ``request_ids`` holds the code of every request id of the legacy feed.
FEED_SESSIONS_SQL = """
WITH states AS (
  SELECT symbol_code AS code, feed, seq, state = 'VALID' AND status = 'ON' AS valid,
         coalesce(lag(state = 'VALID' AND status = 'ON') OVER (PARTITION BY symbol_code, feed ORDER BY seq), false) AS before
  FROM feed_control WHERE feed IN ('tick', 'l2') AND symbol_code IN (SELECT code FROM request_ids)
), moves AS (
  SELECT *, lead(seq) OVER (PARTITION BY code, feed ORDER BY seq) AS end_seq FROM states WHERE valid <> before
), events AS (
  SELECT code, 'tick' AS feed, seq FROM trade_prints JOIN request_ids USING (req_id)
  UNION ALL SELECT code, 'l2', seq FROM depth_updates JOIN request_ids USING (req_id)
)
SELECT s.code, s.feed, CAST(row_number() OVER (PARTITION BY s.code, s.feed ORDER BY s.seq) AS INTEGER) AS session,
       s.seq AS start_seq, end_seq, count(e.seq) AS events
FROM moves s LEFT JOIN events e ON e.code = s.code AND e.feed = s.feed AND e.seq > s.seq AND e.seq < coalesce(end_seq, 9223372036854775807)
WHERE s.valid GROUP BY s.code, s.feed, s.seq, end_seq
"""
