-- Securities joined through sector-index membership to the industry each index tracks.
WITH m AS (SELECT DISTINCT * FROM index_members)
SELECT s.object_id || '-' || m.object_id || '-' || i.object_id AS object_id,
       s.object_id AS object_id_security, m.object_id AS object_id_member, i.object_id AS object_id_industry,
       s.symbol, s.name, s.exchange, s.list_board,
       CASE WHEN regexp_full_match(s.list_date, '[0-9]{8}') THEN CAST(try_strptime(s.list_date, '%Y%m%d') AS DATE) END AS list_date, CASE WHEN regexp_full_match(s.delist_date, '[0-9]{8}') THEN CAST(try_strptime(s.delist_date, '%Y%m%d') AS DATE) END AS delist_date,
       m.index_symbol, CASE WHEN regexp_full_match(m.in_date, '[0-9]{8}') THEN CAST(try_strptime(m.in_date, '%Y%m%d') AS DATE) END AS entry_date, CASE WHEN regexp_full_match(m.out_date, '[0-9]{8}') THEN CAST(try_strptime(m.out_date, '%Y%m%d') AS DATE) END AS remove_date, m.cur_sign,
       i.industry_code, i.industry_name, s.update_date
FROM securities s JOIN m ON m.symbol = s.symbol JOIN industry_codes i ON i.sector_index_symbol = m.index_symbol
