-- The fund master as first loaded: every column as given, copies once.
SELECT DISTINCT * FROM fund_products
