-- Valuation days widened to midnight in the packed instant encoding and narrowed back.
SELECT DISTINCT product_num, trade_date, trade_date * 1000000 AS day_start,
       strftime(CASE WHEN regexp_full_match(substr(CAST(trade_date * 1000000 AS VARCHAR), 1, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(CAST(trade_date * 1000000 AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) END, '%Y%m%d') AS day_back
FROM fund_valuations
