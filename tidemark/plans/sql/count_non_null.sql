-- Price rows with a close price.
SELECT count(close_price) AS n FROM eod_prices
