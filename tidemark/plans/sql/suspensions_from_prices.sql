-- Trading halts: runs of consecutive halted price days per security, resumed on the next priced day.
WITH pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           currency, pre_close, close_price, adj_factor, trade_status, update_date
    FROM eod_prices
), latest AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1 AND trade_date IS NOT NULL
), day AS (
    SELECT symbol, trade_date, currency, pre_close, close_price, adj_factor, trade_status,
           max(update_date) OVER (PARTITION BY symbol, trade_date) AS update_date FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM latest
    ) WHERE rk = 1
), x AS (
    SELECT *, trade_status = 'halted' AS halted,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
           - row_number() OVER (PARTITION BY symbol, trade_status = 'halted' ORDER BY trade_date) AS run
    FROM day
), runs AS (
    SELECT symbol, run, min(trade_date) AS first_day, max(trade_date) AS last_day, count(*) AS days,
           max(update_date) AS update_date
    FROM x WHERE halted GROUP BY symbol, run
)
SELECT r.symbol || '-' || strftime(r.first_day, '%Y%m%d') AS object_id, r.symbol,
       strftime(r.first_day, '%Y%m%d') AS suspend_date, 1 AS suspend_type,
       strftime((SELECT min(d.trade_date) FROM day d WHERE d.symbol = r.symbol AND d.trade_date > r.last_day), '%Y%m%d')
           AS resume_date,
       'halted' AS reason, CAST(r.days AS INTEGER) AS suspend_days, r.update_date
FROM runs r
