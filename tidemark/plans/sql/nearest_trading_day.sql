-- The first SHN trading day on or after 30 days before 2023-06-15, up to that day.
WITH cal AS (
    SELECT DISTINCT object_id,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           exchange, update_date
    FROM trade_calendar
)
SELECT min(trade_date) AS trade_date FROM cal
WHERE exchange = 'SHN' AND trade_date BETWEEN DATE '2023-05-16' AND DATE '2023-06-15'
