-- Income statements at their latest revision per record.
WITH r AS (SELECT DISTINCT * FROM income_statements)
SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_date DESC) AS rk FROM r
) WHERE rk = 1
