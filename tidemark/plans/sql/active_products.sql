-- Funds whose status marks them active.
SELECT DISTINCT product_num, product_id, product_name FROM fund_products WHERE product_status IN (1, 2)
