-- Valuation rows left after deleting funds of status 4 and, by cascade, their valuations.
SELECT * FROM fund_valuations v
WHERE NOT EXISTS (SELECT 1 FROM fund_products f WHERE f.product_status = 4 AND f.product_num = v.product_num)
