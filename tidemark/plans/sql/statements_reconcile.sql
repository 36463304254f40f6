-- Reporting periods whose three statements are incomplete or disagree.
WITH i AS (
    SELECT * FROM (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM income_statements WHERE TRUE
    ) WHERE rk = 1
    ) QUALIFY row_number() OVER (PARTITION BY symbol, report_period, statement_type ORDER BY update_date DESC, object_id DESC) = 1
), b AS (
    SELECT * FROM (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM company_statements WHERE feed = 'balance_sheet'
    ) WHERE rk = 1
    ) QUALIFY row_number() OVER (PARTITION BY symbol, report_period, statement_type ORDER BY update_date DESC, object_id DESC) = 1
), c AS (
    SELECT * FROM (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk
        FROM company_statements WHERE feed = 'cash_flow'
    ) WHERE rk = 1
    ) QUALIFY row_number() OVER (PARTITION BY symbol, report_period, statement_type ORDER BY update_date DESC, object_id DESC) = 1
), k AS (
    SELECT symbol, report_period, statement_type FROM i UNION SELECT symbol, report_period, statement_type FROM b UNION SELECT symbol, report_period, statement_type FROM c
), j AS (
    SELECT k.*, i.object_id IS NOT NULL AS has_income, b.object_id IS NOT NULL AS has_balance, c.object_id IS NOT NULL AS has_cash_flow,
           CAST(b.total_assets - b.total_liabilities - b.total_equity AS DECIMAL(24,4)) AS balance_gap,
           CAST(c.cash_closing - c.cash_opening - c.net_change_in_cash AS DECIMAL(24,4)) AS cash_gap,
           CAST(c.net_profit - i.net_profit AS DECIMAL(24,4)) AS profit_gap
    FROM k LEFT JOIN i USING (symbol, report_period, statement_type) LEFT JOIN b USING (symbol, report_period, statement_type) LEFT JOIN c USING (symbol, report_period, statement_type)
)
SELECT * FROM j
WHERE NOT (has_income AND has_balance AND has_cash_flow) OR balance_gap <> 0 OR cash_gap <> 0 OR profit_gap <> 0
