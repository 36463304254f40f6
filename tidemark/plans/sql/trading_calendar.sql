-- Trading days of exchange SHN, ascending.
WITH cal AS (
    SELECT DISTINCT object_id,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{8}')
                THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE) END AS trade_date,
           exchange, update_date
    FROM trade_calendar
)
SELECT DISTINCT trade_date FROM cal WHERE exchange = 'SHN' AND trade_date IS NOT NULL ORDER BY trade_date
