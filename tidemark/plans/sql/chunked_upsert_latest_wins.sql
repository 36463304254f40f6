-- The price table after merging all pieces: latest revision per record.
WITH pr AS (
    SELECT DISTINCT object_id, symbol, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           currency, pre_close, open_price, high_price, low_price, close_price, pct_change, volume, amount,
           adj_factor, trade_status, update_date
    FROM eod_prices
), prices AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1
)
SELECT * FROM prices
