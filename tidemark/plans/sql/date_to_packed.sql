-- Each calendar row's parsed day as a yyyyMMdd integer.
WITH cal AS (
    SELECT DISTINCT object_id,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           exchange, update_date
    FROM trade_calendar
)
SELECT object_id, trade_date,
       CAST(year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date) AS BIGINT) AS packed
FROM cal
