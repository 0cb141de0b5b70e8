SELECT period_kind, a.account_id, p.plan_month, row_no, channel_name, region, month_spend, month_ndev,
       spend_daily, ndev_daily, month_roi, week_roi, month_price, retent_rate
FROM {{as_of_days}} a JOIN {{sheet_rows}} p USING (account_id)
WHERE p.plan_month = a.plan_month
   OR (period_kind = 'weekly' AND p.plan_month = a.plan_month - INTERVAL 1 MONTH)
