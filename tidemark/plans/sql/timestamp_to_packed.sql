-- Each distinct price modification time as a yyyyMMddHHmmss integer.
SELECT DISTINCT object_id, update_date,
       CAST(year(update_date) AS BIGINT) * 10000000000 + month(update_date) * 100000000
       + day(update_date) * 1000000 + hour(update_date) * 10000 + minute(update_date) * 100
       + CAST(floor(second(update_date)) AS BIGINT) AS packed
FROM eod_prices
