WITH months AS (
    SELECT account_id, date_trunc('month', dates)::DATE AS plan_month, max(dates) AS as_of,
           coalesce(sum(spending) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS cumulate_spend,
           coalesce(sum(price) FILTER (channel_type IS NOT NULL), 0)::DECIMAL(28, 2) AS cumulate_all_price
    FROM {{daily_fact_upsert}} GROUP BY ALL
)
SELECT account_id, plan_month AS month_start, as_of, cumulate_spend, cumulate_all_price,
       cumulate_all_price::DOUBLE / nullif(cumulate_spend, 0) AS cumulate_all_roi,
       cumulate_spend::DOUBLE / nullif(month_spend_target, 0) AS spend_complete,
       cumulate_all_price::DOUBLE / nullif(month_price_target, 0) AS price_complete
FROM months LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
