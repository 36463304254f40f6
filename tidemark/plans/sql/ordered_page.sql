-- Rows 1001 to 1500 of the price source by modification time and record id.
SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY update_date, object_id) AS pos FROM eod_prices
) WHERE pos BETWEEN 1001 AND 1500
