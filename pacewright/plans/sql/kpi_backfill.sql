WITH running AS (
    SELECT DISTINCT account_id, day AS as_of, date_trunc('month', day)::DATE AS plan_month,
           coalesce(sum(spending) FILTER (channel_type = '广告') OVER w, 0)::DECIMAL(28, 2) AS cumulate_spend,
           coalesce(sum(price) FILTER (channel_type IS NOT NULL) OVER w,
                    0)::DECIMAL(28, 2) AS cumulate_all_price
    FROM {{detail_rows}}
    WHERE day IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, date_trunc('month', day) ORDER BY day)
)
SELECT account_id, as_of, day(as_of) / day(last_day(as_of)) AS time_progress,
       cumulate_spend, cumulate_all_price,
       cumulate_all_price::DOUBLE / nullif(cumulate_spend, 0) AS cumulate_all_roi,
       cumulate_spend::DOUBLE / nullif(month_spend_target, 0) AS spend_complete,
       cumulate_all_price::DOUBLE / nullif(month_price_target, 0) AS price_complete,
       cumulate_all_roi / nullif(month_roi_target, 0) AS roi_complete
FROM running LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
