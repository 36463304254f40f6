-- Trading days of a stock's exchange with no price row inside the stock's priced span.
WITH pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           currency, pre_close, open_price, high_price, low_price, close_price, pct_change, volume, amount,
           adj_factor, trade_status, update_date
    FROM eod_prices
), prices AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1
), cal AS (
    SELECT DISTINCT object_id,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           exchange, update_date
    FROM trade_calendar
), span AS (
    SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi, split_part(symbol, '.', -1) AS exchange
    FROM prices WHERE trade_date IS NOT NULL GROUP BY symbol
), days AS (SELECT DISTINCT exchange, trade_date FROM cal WHERE trade_date IS NOT NULL)
SELECT s.symbol, d.trade_date
FROM span s JOIN days d ON d.exchange = s.exchange AND d.trade_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.symbol = s.symbol AND p.trade_date = d.trade_date)
