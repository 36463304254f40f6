-- Members of every index on 2022-06-30 with the index name.
WITH m AS (SELECT DISTINCT * FROM index_members), cur AS (
    SELECT DISTINCT index_symbol, symbol FROM m
    WHERE CASE WHEN regexp_full_match(in_date, '[0-9]{8}') THEN CAST(try_strptime(in_date, '%Y%m%d') AS DATE) END <= DATE '2022-06-30'
      AND (out_date IS NULL OR CASE WHEN regexp_full_match(out_date, '[0-9]{8}') THEN CAST(try_strptime(out_date, '%Y%m%d') AS DATE) END > DATE '2022-06-30')
)
SELECT c.index_symbol, c.symbol, d.index_name FROM cur c LEFT JOIN index_descriptions d USING (index_symbol)
