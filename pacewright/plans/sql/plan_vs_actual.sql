SELECT account_id, row_no, plan_month, channel_name, region, month_spend, month_ndev, month_roi, week_roi,
       month_price, retent_rate, spending, num_dev, num_rech_dev, price
FROM {{normalize_plan}}
JOIN {{daily_as_of}} USING (account_id, plan_month)
LEFT JOIN (FROM {{segment_totals}} WHERE grain = 'channel_region') USING (account_id, channel_name, region)
