SELECT period_kind, account_id, row_no, category AS month_category, day AS dates, channel_type,
       spending, num_dev, price
FROM {{extract_rows}}
WHERE period_kind <> 'daily' AND category IN ('this_month', 'last_month', 'last_year_month')
