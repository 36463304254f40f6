-- Index-level income statement figures per reporting period, over members valid at the period end.
WITH r AS (SELECT DISTINCT * FROM income_statements), latest AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM r
    ) WHERE rk = 1
), st AS (
    SELECT *, CASE WHEN regexp_full_match(report_period, '[0-9]{8}')
                   THEN CAST(try_strptime(report_period, '%Y%m%d') AS DATE) END AS period_end
    FROM latest WHERE statement_type IN ('consolidated', 'consolidated_restated')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, period_end
        ORDER BY CASE WHEN regexp_full_match(ann_date, '[0-9]{8}') THEN CAST(try_strptime(ann_date, '%Y%m%d') AS DATE) END DESC NULLS LAST,
                 update_date DESC, object_id DESC) = 1
), m AS (
    SELECT DISTINCT index_symbol, symbol,
           CASE WHEN regexp_full_match(in_date, '[0-9]{8}') THEN CAST(try_strptime(in_date, '%Y%m%d') AS DATE) END AS d_in,
           out_date,
           CASE WHEN regexp_full_match(out_date, '[0-9]{8}') THEN CAST(try_strptime(out_date, '%Y%m%d') AS DATE) END AS d_out
    FROM index_members
), j AS (
    SELECT DISTINCT m.index_symbol, st.* FROM st JOIN m ON m.symbol = st.symbol
    WHERE st.period_end IS NOT NULL AND m.d_in <= st.period_end AND (m.out_date IS NULL OR m.d_out > st.period_end)
)
SELECT index_symbol || '-' || strftime(period_end, '%Y%m%d') AS object_id, index_symbol, period_end AS report_period,
       CAST(count(DISTINCT symbol) AS BIGINT) AS members,
       CAST(sum(tot_oper_rev) AS DECIMAL(38,4)) AS tot_oper_rev, CAST(sum(oper_rev) AS DECIMAL(38,4)) AS oper_rev,
       CAST(sum(oper_cost) AS DECIMAL(38,4)) AS oper_cost, CAST(sum(oper_profit) AS DECIMAL(38,4)) AS oper_profit,
       CAST(sum(tot_profit) AS DECIMAL(38,4)) AS tot_profit, CAST(sum(net_profit) AS DECIMAL(38,4)) AS net_profit,
       CAST(sum(net_profit_parent) AS DECIMAL(38,4)) AS net_profit_parent, max(update_date) AS update_date
FROM j GROUP BY index_symbol, period_end
