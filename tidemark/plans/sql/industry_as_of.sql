-- Each security's industry and top-level sector on 2022-06-30.
WITH a AS (
    SELECT DISTINCT object_id, symbol, industry_code, remove_date,
           CASE WHEN regexp_full_match(entry_date, '[0-9]{8}') THEN CAST(try_strptime(entry_date, '%Y%m%d') AS DATE) END AS entry, CASE WHEN regexp_full_match(remove_date, '[0-9]{8}') THEN CAST(try_strptime(remove_date, '%Y%m%d') AS DATE) END AS removed
    FROM industry_assignments
), pick AS (
    SELECT symbol, industry_code FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY entry DESC, object_id DESC) AS rk FROM a
        WHERE entry IS NOT NULL AND entry <= DATE '2022-06-30'
          AND (remove_date IS NULL OR removed > DATE '2022-06-30')
    ) WHERE rk = 1
)
SELECT p.symbol, p.industry_code, c.industry_name, substr(p.industry_code, 1, 2) AS level1_code,
       c1.industry_name AS level1_name
FROM pick p LEFT JOIN industry_codes c ON c.industry_code = p.industry_code
LEFT JOIN industry_codes c1 ON c1.industry_code = substr(p.industry_code, 1, 2)
