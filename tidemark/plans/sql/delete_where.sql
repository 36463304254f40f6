-- Price rows left after deleting those with zero volume.
SELECT * FROM eod_prices WHERE NOT coalesce(volume = 0, false)
