-- Dividend and adjustment events: days on which a security's cumulative adjustment factor changes.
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
    SELECT *, lag(adj_factor) OVER w AS adj_before, lag(close_price) OVER w AS prev_close,
           lag(trade_date) OVER w AS record_day
    FROM day WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol || '-' || strftime(trade_date, '%Y%m%d') AS object_id, symbol,
       strftime(trade_date, '%Y%m%d') AS ex_date, strftime(record_day, '%Y%m%d') AS record_date,
       CASE WHEN trade_status = 'ex-dividend' THEN 'dividend' ELSE 'adjustment' END AS event_type,
       currency, prev_close, pre_close, adj_before AS adj_factor_before, adj_factor AS adj_factor_after,
       adj_factor / adj_before AS adj_ratio,
       round(CAST(prev_close AS DOUBLE) * (1.0 - 1.0 / (adj_factor / adj_before)), 4) AS cash_equivalent,
       trade_status AS status, update_date
FROM x WHERE adj_before IS NOT NULL AND adj_factor <> adj_before
