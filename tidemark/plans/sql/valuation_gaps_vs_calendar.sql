-- SHN trading days with no valuation row for a fund between its first and last valuation days.
WITH parsed AS (
    SELECT product_num,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fund_valuations
), v AS (SELECT DISTINCT product_num, d AS trade_date FROM parsed WHERE d IS NOT NULL AND product_num IS NOT NULL),
span AS (SELECT product_num, min(trade_date) AS lo, max(trade_date) AS hi FROM v GROUP BY product_num),
days AS (
    SELECT DISTINCT CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) AS trade_date FROM trade_calendar
    WHERE exchange = 'SHN' AND regexp_full_match(trade_date, '[0-9]{8}') AND try_strptime(trade_date, '%Y%m%d') IS NOT NULL
)
SELECT s.product_num, d.trade_date
FROM span s JOIN days d ON d.trade_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.product_num = s.product_num AND v.trade_date = d.trade_date)
