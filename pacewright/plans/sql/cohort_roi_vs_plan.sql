WITH cohorts AS (
    SELECT account_id, week_no, channel_name, region, plan_month,
           coalesce(sum(spending), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(cum_price_week1), 0)::DECIMAL(28, 2) AS week1_price
    FROM {{weekly_cohorts}} JOIN {{published_weeks}} USING (account_id, act_weeks)
    WHERE period_kind = 'daily' AND channel_type = '广告' AND channel_name IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
), first_lines AS (
    SELECT account_id, plan_month, channel_name, region, first(week_roi ORDER BY row_no) AS target_roi
    FROM {{normalize_plan}} GROUP BY ALL
)
SELECT c.*, week1_price::DOUBLE / nullif(spending, 0) AS week1_roi, target_roi,
       week1_roi / nullif(target_roi, 0) AS roi_complete
FROM cohorts c LEFT JOIN first_lines USING (account_id, plan_month, channel_name, region)
