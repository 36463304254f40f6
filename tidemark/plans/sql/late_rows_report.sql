-- Per stock: price records written more than five days after their trade date, and the longest delay.
WITH r AS (
    SELECT DISTINCT * FROM eod_prices
), d AS (
    SELECT symbol,
           date_diff('day', CAST(try_strptime(trade_date, '%Y%m%d') AS DATE), CAST(update_date AS DATE)) AS delay
    FROM r WHERE regexp_full_match(trade_date, '[0-9]{8}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL
)
SELECT symbol, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d WHERE delay > 5 GROUP BY symbol
