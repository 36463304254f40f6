-- Rolling annualised volatility (20 and 250 rows) and 250-row downside volatility per fund and day.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fund_valuations
), v AS (
    SELECT DISTINCT CAST(product_num AS VARCHAR) || '-' || strftime(d, '%Y-%m-%d') AS object_id,
           product_num, product_id, product_name, d AS trade_date, is_fund_open_day,
           assets_total_value, net_value, unit_net_value, total_unit_net_value, stock_value
    FROM parsed WHERE d IS NOT NULL AND product_num IS NOT NULL
), c AS (
    SELECT product_num, trade_date, net_value,
           CASE WHEN lag(net_value) OVER w <> 0
                THEN CAST(net_value - lag(net_value) OVER w AS DOUBLE) / CAST(lag(net_value) OVER w AS DOUBLE)
           END AS r
    FROM v WINDOW w AS (PARTITION BY product_num ORDER BY trade_date)
)
SELECT product_num, trade_date,
       CASE WHEN count(*) OVER w20 >= 20 AND count(r) OVER w20 >= 2 THEN stddev_samp(r) OVER w20 * sqrt(250) END AS vol_20,
       CASE WHEN count(*) OVER w250 >= 250 AND count(r) OVER w250 >= 2 THEN stddev_samp(r) OVER w250 * sqrt(250) END AS vol_250,
       CASE WHEN count(*) OVER w250 >= 250 AND count(r) OVER w250 >= 2
            THEN sqrt(avg(CASE WHEN r IS NOT NULL THEN pow(least(r, 0.0), 2) END) OVER w250) * sqrt(250) END AS downside_vol_250
FROM c
WINDOW w20 AS (PARTITION BY product_num ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w250 AS (PARTITION BY product_num ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
