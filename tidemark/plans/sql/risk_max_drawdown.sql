-- Each fund's largest peak-to-trough fall of net value, with its dates and length in rows.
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
), k AS (
    SELECT product_num, trade_date, net_value,
           row_number() OVER w AS rn,
           max(net_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runmax
    FROM c WHERE net_value > 0 WINDOW w AS (PARTITION BY product_num ORDER BY trade_date)
), dd AS (
    SELECT *, 1.0 - CAST(net_value AS DOUBLE) / CAST(runmax AS DOUBLE) AS dd FROM k
), worst AS (
    SELECT product_num, max(dd) AS mdd FROM dd GROUP BY product_num
), trough AS (
    SELECT d.product_num, w.mdd, min(d.rn) AS trough_rn FROM dd d JOIN worst w USING (product_num)
    WHERE d.dd = w.mdd GROUP BY d.product_num, w.mdd
), t2 AS (
    SELECT t.product_num, t.mdd, t.trough_rn, d.trade_date AS trough_date, d.runmax
    FROM trough t JOIN dd d ON d.product_num = t.product_num AND d.rn = t.trough_rn
), peak AS (
    SELECT t.product_num, max(d.rn) AS peak_rn FROM t2 t JOIN dd d
      ON d.product_num = t.product_num AND d.rn <= t.trough_rn AND d.net_value = t.runmax
    GROUP BY t.product_num
), mdd AS (
    SELECT t.product_num, t.mdd AS max_drawdown,
           CASE WHEN t.mdd > 0 THEN d.trade_date END AS peak_date,
           CASE WHEN t.mdd > 0 THEN t.trough_date END AS trough_date,
           CAST(CASE WHEN t.mdd > 0 THEN t.trough_rn - p.peak_rn ELSE 0 END AS INTEGER) AS drawdown_rows
    FROM t2 t JOIN peak p USING (product_num)
    JOIN dd d ON d.product_num = p.product_num AND d.rn = p.peak_rn
)
SELECT * FROM mdd
