WITH lines AS {{current_lines}}, actuals AS (
    SELECT account_id, plan_month, channel_name, region, count(*) AS row_count,
           coalesce(sum(spending), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(num_dev), 0)::BIGINT AS num_dev, coalesce(sum(price), 0)::DECIMAL(28, 2) AS price
    FROM {{detail_rows}} JOIN {{daily_as_of}} USING (account_id)
    GROUP BY ALL
)
SELECT account_id, channel_name, region,
       CASE WHEN month_no IS NULL THEN 'no_plan'
            WHEN channel_name IS NULL OR region IS NULL THEN 'missing_label'
            WHEN NOT EXISTS (FROM lines l
                             WHERE l.account_id = a.account_id AND l.channel_name = a.channel_name)
                THEN 'unplanned_channel'
            ELSE 'unplanned_region' END AS reason,
       row_count, spending, num_dev, price
FROM actuals a
LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
ANTI JOIN lines USING (account_id, channel_name, region)
