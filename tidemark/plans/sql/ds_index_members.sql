-- Constituents of all indexes with each index's description; undescribed indexes kept.
WITH m AS (SELECT DISTINCT * FROM index_members)
SELECT m.object_id, m.index_symbol, m.symbol, CASE WHEN regexp_full_match(m.in_date, '[0-9]{8}') THEN CAST(try_strptime(m.in_date, '%Y%m%d') AS DATE) END AS in_date, CASE WHEN regexp_full_match(m.out_date, '[0-9]{8}') THEN CAST(try_strptime(m.out_date, '%Y%m%d') AS DATE) END AS out_date,
       m.cur_sign, m.update_date, d.index_abbr, d.index_name, d.family, d.exchange, d.base_period, d.base_point,
       d.list_date, d.weights_rule, d.publisher, d.index_intro, CASE WHEN regexp_full_match(d.expire_date, '[0-9]{8}') THEN CAST(try_strptime(d.expire_date, '%Y%m%d') AS DATE) END AS expire_date,
       d.update_date AS description_update_date
FROM m LEFT JOIN index_descriptions d ON d.index_symbol = m.index_symbol 
