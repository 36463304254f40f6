-- Equal-weighted index levels chained from the members' mean daily returns.
WITH p AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date), row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM eod_prices WHERE TRUE
    ) WHERE rk = 1
), d AS (
    SELECT symbol, trade_date, CAST(close_price AS DOUBLE) * adj_factor AS adj_close
    FROM p WHERE trade_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) = 1
), r AS (
    SELECT symbol, trade_date, CASE WHEN lag(adj_close) OVER w <> 0 THEN adj_close / lag(adj_close) OVER w - 1 END AS ret
    FROM d WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), h AS (
    SELECT DISTINCT m.index_symbol, r.symbol, r.trade_date, r.ret
    FROM r JOIN index_members m ON m.symbol = r.symbol AND CASE WHEN regexp_full_match(m.in_date, '[0-9]{8}') THEN CAST(try_strptime(m.in_date, '%Y%m%d') AS DATE) END <= r.trade_date
         AND (m.out_date IS NULL OR CASE WHEN regexp_full_match(m.out_date, '[0-9]{8}') THEN CAST(try_strptime(m.out_date, '%Y%m%d') AS DATE) END > r.trade_date)
    WHERE r.ret IS NOT NULL
), g AS (
    SELECT index_symbol, trade_date, count(*) AS members, avg(ret) AS day_return FROM h GROUP BY ALL
), b AS (
    SELECT * FROM index_descriptions QUALIFY row_number() OVER (PARTITION BY index_symbol ORDER BY object_id DESC) = 1
)
SELECT index_symbol, trade_date, members, day_return,
       CAST(base_point AS DOUBLE) * product(1 + day_return) OVER (PARTITION BY index_symbol ORDER BY trade_date) AS level
FROM g JOIN b USING (index_symbol)
