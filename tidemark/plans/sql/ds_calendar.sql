-- The calendar table as first loaded: parsed dates, copies once.
WITH cal AS (
    SELECT DISTINCT object_id,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           exchange, update_date
    FROM trade_calendar
)
SELECT * FROM cal
