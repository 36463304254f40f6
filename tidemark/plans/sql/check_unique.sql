-- Complete holdings natural keys held by more than one row.
SELECT trade_date, product_num, product_account_type, exch_id, stock_id, bs_flag, hedge_flag, count(*) AS n
FROM fund_positions
WHERE trade_date IS NOT NULL AND product_num IS NOT NULL AND product_account_type IS NOT NULL AND exch_id IS NOT NULL
  AND stock_id IS NOT NULL AND bs_flag IS NOT NULL AND hedge_flag IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
