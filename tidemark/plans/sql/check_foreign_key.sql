-- Holdings fund numbers with no fund master row, with their row counts.
SELECT product_num, count(*) AS n FROM fund_positions p
WHERE product_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fund_products f WHERE f.product_num = p.product_num)
GROUP BY product_num
