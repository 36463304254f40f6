-- Price days that contradict the dividend and suspension records.
WITH p AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date), row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM eod_prices WHERE TRUE
    ) WHERE rk = 1
), d AS (
    SELECT * FROM p WHERE trade_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) = 1
), f AS (
    SELECT symbol, trade_date, trade_status = 'halted' AS halted,
           lag(adj_factor) OVER w IS NOT NULL AS later, coalesce(adj_factor <> lag(adj_factor) OVER w, FALSE) AS adjusted
    FROM d WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), e AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM stock_events WHERE TRUE
    ) WHERE rk = 1
), g AS (
    SELECT f.*,
           EXISTS (SELECT 1 FROM e WHERE e.feed = 'dividend' AND e.symbol = f.symbol AND CASE WHEN regexp_full_match(e.ex_date, '[0-9]{8}') THEN CAST(try_strptime(e.ex_date, '%Y%m%d') AS DATE) END = f.trade_date) AS event,
           EXISTS (SELECT 1 FROM e WHERE e.feed = 'suspension' AND e.suspend_type = 1 AND e.symbol = f.symbol
                   AND CASE WHEN regexp_full_match(e.suspend_date, '[0-9]{8}') THEN CAST(try_strptime(e.suspend_date, '%Y%m%d') AS DATE) END <= f.trade_date
                   AND (e.resume_date IS NULL OR CASE WHEN regexp_full_match(e.resume_date, '[0-9]{8}') THEN CAST(try_strptime(e.resume_date, '%Y%m%d') AS DATE) END > f.trade_date)) AS suspended
    FROM f
)
SELECT symbol, trade_date, 'adjustment without event' AS kind FROM g WHERE adjusted AND NOT event
UNION ALL SELECT symbol, trade_date, 'event without adjustment' FROM g WHERE event AND NOT adjusted AND later
UNION ALL SELECT symbol, trade_date, 'halt without record' FROM g WHERE halted AND NOT suspended
UNION ALL SELECT symbol, trade_date, 'record without halt' FROM g WHERE suspended AND NOT halted
