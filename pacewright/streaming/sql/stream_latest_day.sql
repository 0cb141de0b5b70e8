SELECT account_id, dates AS as_of, prev_date, spending AS spend_all, num_dev AS num_dev_all,
       price AS price_all, spending_pct AS spend_all_pct, num_dev_pct AS num_dev_all_pct
FROM {{day_over_day}}
QUALIFY dates = max(dates) OVER (PARTITION BY account_id)
