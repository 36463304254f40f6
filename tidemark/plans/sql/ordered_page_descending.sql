-- Rows 1001 to 1500 of the price source from the newest record backwards.
SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY update_date DESC, object_id DESC) AS pos FROM eod_prices
) WHERE pos BETWEEN 1001 AND 1500
