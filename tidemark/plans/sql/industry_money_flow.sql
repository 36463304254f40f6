-- Net money flow per day, top-level industry and order size.
WITH r AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date), row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM stock_order_flow WHERE feed = 'money_flow'
    ) WHERE rk = 1
), d AS (
    SELECT * FROM r WHERE trade_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) = 1
), a AS (
    SELECT DISTINCT symbol, industry_code, object_id, CASE WHEN regexp_full_match(entry_date, '[0-9]{8}') THEN CAST(try_strptime(entry_date, '%Y%m%d') AS DATE) END AS entry, remove_date, CASE WHEN regexp_full_match(remove_date, '[0-9]{8}') THEN CAST(try_strptime(remove_date, '%Y%m%d') AS DATE) END AS removed
    FROM industry_assignments
), j AS (
    SELECT d.*, (SELECT a.industry_code FROM a WHERE a.symbol = d.symbol AND a.entry <= d.trade_date
                 AND (a.remove_date IS NULL OR a.removed > d.trade_date)
                 ORDER BY a.entry DESC, a.object_id DESC LIMIT 1)[1:2] AS level1_code
    FROM d
)
SELECT trade_date, level1_code, count(*) AS stocks,
       CAST(sum(buy_value_exlarge_order - sell_value_exlarge_order) AS DECIMAL(38,4)) AS net_exlarge,
       CAST(sum(buy_value_large_order - sell_value_large_order) AS DECIMAL(38,4)) AS net_large,
       CAST(sum(buy_value_med_order - sell_value_med_order) AS DECIMAL(38,4)) AS net_med,
       CAST(sum(buy_value_small_order - sell_value_small_order) AS DECIMAL(38,4)) AS net_small
FROM j GROUP BY ALL
