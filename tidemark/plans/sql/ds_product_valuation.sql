-- The valuation table as first loaded: parsed dates, fund-and-day key, copies once.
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
SELECT * FROM v
