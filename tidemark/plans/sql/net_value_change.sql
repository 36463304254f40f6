-- Fund net-value changes over 1, 20, 60 and 250 rows, from the raw valuation source.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(trade_date AS VARCHAR), '[0-9]{8}')
                THEN CAST(try_strptime(CAST(trade_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
    FROM fund_valuations
), v AS (
    SELECT DISTINCT product_num, product_id, product_name, d AS trade_date, is_fund_open_day,
           assets_total_value, net_value, unit_net_value, total_unit_net_value, stock_value
    FROM parsed WHERE d IS NOT NULL AND product_num IS NOT NULL
), l AS (
    SELECT product_num, product_id, product_name, trade_date, net_value,
           lag(net_value, 1) OVER w AS pd, lag(net_value, 20) OVER w AS pm,
           lag(net_value, 60) OVER w AS pq, lag(net_value, 250) OVER w AS py
    FROM v WINDOW w AS (PARTITION BY product_num ORDER BY trade_date)
), r AS (
    SELECT *,
           CASE WHEN pd <> 0 THEN CAST(net_value - pd AS DOUBLE) / CAST(pd AS DOUBLE) END AS rd,
           CASE WHEN pm <> 0 THEN CAST(net_value - pm AS DOUBLE) / CAST(pm AS DOUBLE) END AS rm,
           CASE WHEN pq <> 0 THEN CAST(net_value - pq AS DOUBLE) / CAST(pq AS DOUBLE) END AS rq,
           CASE WHEN py <> 0 THEN CAST(net_value - py AS DOUBLE) / CAST(py AS DOUBLE) END AS ry
    FROM l
)
SELECT product_num, product_id, product_name, trade_date, net_value,
       pd AS previous_net_value_d, net_value - pd AS chg_d, rd AS chg_rate_d,
       CASE WHEN rd IS NOT NULL THEN (CASE WHEN round(rd * 10000, 2) < 0 THEN '-' ELSE '' END)
            || printf('%05.2f', abs(round(rd * 10000, 2))) || '%%' END AS pb_fmt_d,
       pm AS previous_net_value_m, net_value - pm AS chg_m, rm AS chg_rate_m,
       CASE WHEN rm IS NOT NULL THEN (CASE WHEN round(rm * 10000, 2) < 0 THEN '-' ELSE '' END)
            || printf('%05.2f', abs(round(rm * 10000, 2))) || '%%' END AS pb_fmt_m,
       pq AS previous_net_value_q, net_value - pq AS chg_q, rq AS chg_rate_q,
       CASE WHEN rq IS NOT NULL THEN (CASE WHEN round(rq * 10000, 2) < 0 THEN '-' ELSE '' END)
            || printf('%05.2f', abs(round(rq * 10000, 2))) || '%%' END AS pb_fmt_q,
       py AS previous_net_value_y, net_value - py AS chg_y, ry AS chg_rate_y,
       CASE WHEN ry IS NOT NULL THEN (CASE WHEN round(ry * 10000, 2) < 0 THEN '-' ELSE '' END)
            || printf('%05.2f', abs(round(ry * 10000, 2))) || '%%' END AS pb_fmt_y
FROM r
