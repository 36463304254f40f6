-- Daily index market value and multiples, from its members' stock indicators on that day.
WITH ind AS (
WITH pr AS (
    SELECT DISTINCT object_id, symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           close_price, volume, update_date
    FROM eod_prices
), latest AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM pr
    ) WHERE rk = 1 AND trade_date IS NOT NULL
), day AS (
    SELECT symbol, trade_date, close_price, volume,
           max(update_date) OVER (PARTITION BY symbol, trade_date) AS update_date FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_date DESC, object_id DESC) AS rk
        FROM latest
    ) WHERE rk = 1
), r AS (SELECT DISTINCT * FROM income_statements), st AS (
    SELECT * EXCLUDE (rk),
           CASE WHEN regexp_full_match(ann_date, '[0-9]{8}') THEN CAST(try_strptime(ann_date, '%Y%m%d') AS DATE) END AS ann_day,
           CASE WHEN regexp_full_match(report_period, '[0-9]{8}') THEN CAST(try_strptime(report_period, '%Y%m%d') AS DATE) END AS period_end
    FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM r)
    WHERE rk = 1 AND statement_type IN ('consolidated', 'consolidated_restated')
), pick AS (
    SELECT d.*, s.report_period, s.ann_day, s.period_end, s.net_profit_parent, s.eps_basic, s.oper_rev,
           s.update_date AS st_update,
           row_number() OVER (PARTITION BY d.symbol, d.trade_date
                              ORDER BY s.ann_day DESC NULLS LAST, s.period_end DESC NULLS LAST,
                                       s.update_date DESC NULLS LAST, s.object_id DESC NULLS LAST) AS rk
    FROM day d LEFT JOIN st s ON s.symbol = d.symbol AND s.ann_day IS NOT NULL AND s.ann_day <= d.trade_date
), x AS (
    SELECT * EXCLUDE (rk),
           CASE WHEN eps_basic <> 0 THEN CAST(net_profit_parent AS DOUBLE) / eps_basic END AS shares_est,
           max(close_price) OVER w AS high_52w, min(close_price) OVER w AS low_52w
    FROM pick WHERE rk = 1
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
), y AS (
    SELECT *, CAST(close_price AS DOUBLE) * shares_est AS total_mv,
           CAST(net_profit_parent AS DOUBLE) * 12.0 / month(period_end) AS profit,
           CAST(oper_rev AS DOUBLE) * 12.0 / month(period_end) AS sales
    FROM x
)
SELECT symbol || '-' || strftime(trade_date, '%Y%m%d') AS object_id, symbol, trade_date, close_price, shares_est,
       total_mv, CASE WHEN profit <> 0 THEN total_mv / profit END AS pe_annualised,
       CASE WHEN sales <> 0 THEN total_mv / sales END AS ps_annualised,
       CASE WHEN shares_est > 0 THEN CAST(volume AS DOUBLE) / shares_est * 100 END AS turnover,
       high_52w, low_52w, report_period AS basis_report_period, strftime(ann_day, '%Y%m%d') AS basis_ann_date,
       CASE WHEN st_update IS NULL OR update_date >= st_update THEN update_date ELSE st_update END AS update_date
FROM y
), m AS (
    SELECT DISTINCT index_symbol, symbol,
           CASE WHEN regexp_full_match(in_date, '[0-9]{8}') THEN CAST(try_strptime(in_date, '%Y%m%d') AS DATE) END AS d_in,
           out_date,
           CASE WHEN regexp_full_match(out_date, '[0-9]{8}') THEN CAST(try_strptime(out_date, '%Y%m%d') AS DATE) END AS d_out
    FROM index_members
), j AS (
    SELECT DISTINCT m.index_symbol, i.symbol, i.trade_date, i.total_mv, i.update_date,
           CASE WHEN i.pe_annualised IS NOT NULL THEN i.total_mv / i.pe_annualised END AS profit,
           CASE WHEN i.ps_annualised IS NOT NULL THEN i.total_mv / i.ps_annualised END AS sales
    FROM ind i JOIN m ON m.symbol = i.symbol
    WHERE m.d_in <= i.trade_date AND (m.out_date IS NULL OR m.d_out > i.trade_date)
), a AS (
    SELECT index_symbol, trade_date, count(*) AS members, count(total_mv) AS priced_members,
           sum(total_mv) AS total_mv, sum(CASE WHEN profit IS NOT NULL THEN total_mv END) AS mv_p, sum(profit) AS profit,
           sum(CASE WHEN sales IS NOT NULL THEN total_mv END) AS mv_s, sum(sales) AS sales, max(update_date) AS update_date
    FROM j GROUP BY index_symbol, trade_date
)
SELECT index_symbol || '-' || strftime(trade_date, '%Y%m%d') AS object_id, index_symbol, trade_date,
       CAST(members AS BIGINT) AS members, CAST(priced_members AS BIGINT) AS priced_members, total_mv,
       CASE WHEN profit <> 0 THEN mv_p / profit END AS pe_annualised,
       CASE WHEN sales <> 0 THEN mv_s / sales END AS ps_annualised, update_date
FROM a
