-- Holdings with NULL hedge flag, stock name and suspension flag replaced by 'NA'.
SELECT trade_date, product_num, product_name, product_account_type, exch_id, stock_id,
       coalesce(stock_name, 'NA') AS stock_name, stock_type, bs_flag, coalesce(hedge_flag, 'NA') AS hedge_flag,
       coalesce(suspended_flag, 'NA') AS suspended_flag, previous_qty, post_qty, cost_price, close_price,
       stock_value, today_pnl, float_pnl
FROM fund_positions
