WITH budgets AS (
    SELECT account_id, as_of, channel_name, region, sum(month_spend)::DECIMAL(28, 2) AS budget
    FROM {{current_lines}} WHERE channel_name IS NOT NULL AND region IS NOT NULL GROUP BY ALL
), spend AS (
    SELECT account_id, channel_name, region, sum(spending) AS spending
    FROM {{detail_rows}} JOIN {{daily_as_of}} USING (account_id)
    WHERE channel_type = '广告' AND day >= plan_month
    GROUP BY ALL
)
SELECT account_id, channel_name, region, budget, coalesce(spending, 0)::DECIMAL(28, 2) AS spent,
       (budget - spent)::DECIMAL(28, 2) AS remaining, (last_day(as_of) - as_of)::INTEGER AS days_left,
       spent::DOUBLE / day(as_of) AS current_daily,
       greatest(remaining, 0)::DOUBLE / nullif(days_left, 0) AS allowed_daily
FROM budgets LEFT JOIN spend USING (account_id, channel_name, region)
WHERE budget > 0
