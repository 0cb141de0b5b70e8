SELECT account_id, plan_month,
       7 * coalesce(sum(spend_daily), 0) AS week_spend,
       7 * coalesce(sum(ndev_daily), 0) AS week_ndev,
       7 * coalesce(sum(ndev_daily) FILTER (channel_name = '自然渠道'), 0) AS week_or_ndev,
       coalesce(sum(l.week_ad_price), 0) AS week_ad_price
FROM {{sheet_targets}} LEFT JOIN {{normalize_plan}} l USING (account_id, plan_month)
GROUP BY ALL
