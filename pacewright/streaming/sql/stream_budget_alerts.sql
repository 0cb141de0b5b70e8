WITH budgets AS (
    SELECT account_id, plan_month AS month_start, channel_name, sum(month_spend)::DECIMAL(28, 2) AS budget
    FROM {{sheet_rows}} WHERE is_line GROUP BY ALL
), running AS (
    SELECT DISTINCT account_id, date_trunc('month', day)::DATE AS month_start, channel_name, day,
           sum(spending) OVER (PARTITION BY account_id, date_trunc('month', day), channel_name
                               ORDER BY day) AS spent
    FROM {{detail_rows}} WHERE channel_type = '广告' AND day IS NOT NULL
)
SELECT account_id, month_start, channel_name, threshold_pct, budget, min(day) AS reached_on,
       arg_min(spent, day)::DECIMAL(28, 2) AS cum_spend
FROM running JOIN budgets USING (account_id, month_start, channel_name), (VALUES (80), (100)) t(threshold_pct)
WHERE budget > 0 AND spent * 100 >= budget * threshold_pct
GROUP BY ALL
