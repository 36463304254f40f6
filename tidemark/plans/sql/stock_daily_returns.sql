-- Daily adjusted close and row-to-row return of every stock.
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
), d AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) * adj_factor AS adj_close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM prices WHERE trade_date IS NOT NULL
    ) WHERE rk = 1
)
SELECT symbol, trade_date, adj_close,
       CASE WHEN lag(adj_close) OVER w <> 0 THEN adj_close / lag(adj_close) OVER w - 1 END AS ret
FROM d WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
