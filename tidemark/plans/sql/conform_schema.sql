-- The fund master with a column renamed, two retyped, one dropped and one added.
SELECT product_num, product_id, product_name, product_full_name AS full_name, institution_id, product_type,
       CASE WHEN regexp_full_match(CAST(open_date AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(open_date AS VARCHAR), '%Y%m%d') AS DATE) END AS open_date, CASE WHEN regexp_full_match(CAST(end_date AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(end_date AS VARCHAR), '%Y%m%d') AS DATE) END AS end_date,
       currency_id_list, exch_id_list, product_status, product_status IN (1, 2) AS is_active,
       input_time, nav, current_asset
FROM fund_products
