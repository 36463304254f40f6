-- Holdings rows left after deleting those with a NULL hedge flag or close price.
SELECT * FROM fund_positions WHERE hedge_flag IS NOT NULL AND close_price IS NOT NULL
