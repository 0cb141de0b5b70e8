SELECT period_kind, account_id, row_no, dates AS month_category, channel_type,
       spending, num_dev, num_rech_dev, price
FROM {{extract_rows}}
WHERE period_kind <> 'daily' AND category = 'now_month'
