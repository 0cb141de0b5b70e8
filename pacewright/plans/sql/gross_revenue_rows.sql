SELECT period_kind, account_id, row_no,
       if(period_kind = 'daily', 'this_month', channel_type) AS month_category,
       elapsed_days AS now_days, num_rech_dev, price
FROM {{extract_rows}}
WHERE category = 'month_amount' AND month_category IS DISTINCT FROM 'last_year_month'
