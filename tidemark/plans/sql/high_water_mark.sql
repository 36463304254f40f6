-- Greatest modification time in the price source.
SELECT max(update_date) AS mark FROM eod_prices
