WITH actuals AS (
    SELECT account_id, dates AS act_weeks,
           coalesce(sum(w.spending) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(w.num_dev), 0)::BIGINT AS num_dev,
           coalesce(sum(w.num_dev) FILTER (channel_type = '自然'), 0)::BIGINT AS or_num_dev,
           coalesce(sum(price) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS ad_price
    FROM weekly_extract w WHERE category = 'weekly' GROUP BY ALL
)
SELECT account_id, week_no, act_weeks, spending, num_dev, or_num_dev, ad_price,
       spending / nullif(week_spend, 0) AS spend_complete, num_dev / nullif(week_ndev, 0) AS ndev_complete,
       or_num_dev / nullif(week_or_ndev, 0) AS or_ndev_complete,
       ad_price / nullif(week_ad_price, 0) AS ad_price_complete
FROM {{trailing_weeks}}
LEFT JOIN {{plan_week_totals}} USING (account_id, plan_month)
LEFT JOIN actuals USING (account_id, act_weeks)
