-- Securities joined to their industry assignments and industry names; complete matches only.
WITH a AS (SELECT DISTINCT * FROM industry_assignments)
SELECT s.object_id || '-' || a.object_id || '-' || i.object_id AS object_id,
       s.object_id AS object_id_security, a.object_id AS object_id_assignment, i.object_id AS object_id_industry,
       s.symbol, s.name, s.company_name, s.company_name_eng, s.exchange, s.list_board,
       CASE WHEN regexp_full_match(s.list_date, '[0-9]{8}') THEN CAST(try_strptime(s.list_date, '%Y%m%d') AS DATE) END AS list_date, CASE WHEN regexp_full_match(s.delist_date, '[0-9]{8}') THEN CAST(try_strptime(s.delist_date, '%Y%m%d') AS DATE) END AS delist_date,
       a.industry_code, CASE WHEN regexp_full_match(a.entry_date, '[0-9]{8}') THEN CAST(try_strptime(a.entry_date, '%Y%m%d') AS DATE) END AS entry_date, CASE WHEN regexp_full_match(a.remove_date, '[0-9]{8}') THEN CAST(try_strptime(a.remove_date, '%Y%m%d') AS DATE) END AS remove_date, a.cur_sign,
       i.industry_name, i.industry_level, s.update_date
FROM securities s JOIN a ON a.symbol = s.symbol JOIN industry_codes i ON i.industry_code = a.industry_code
