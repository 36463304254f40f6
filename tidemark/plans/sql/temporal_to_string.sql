-- Each security's listing date as yyyy/MM/dd text.
SELECT object_id, strftime(CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN CAST(try_strptime(list_date, '%Y%m%d') AS DATE) END, '%Y/%m/%d') AS list_date_text FROM securities
