SELECT account_id, week_no, week_category, week_start, plan_month,
       week_spend, week_ndev, week_or_ndev, week_ad_price
FROM {{trailing_weeks}} LEFT JOIN {{plan_week_totals}} USING (account_id, plan_month)
