WITH measures AS (
    SELECT account_id, channel_type, dates,
           unnest(['spending', 'num_dev', 'num_rech_dev', 'price']) AS measure,
           unnest([spending, num_dev, num_rech_dev, price]) AS amount
    FROM monthly_extract
    WHERE category = 'now_month' AND channel_type IS NOT NULL
      AND dates IN ('this_month', 'last_month', 'last_year_month')
)
SELECT account_id, channel_type, measure,
       (sum(amount) FILTER (dates = 'this_month'))::DECIMAL(28, 2) AS this_month_value,
       (sum(amount) FILTER (dates = 'last_month'))::DECIMAL(28, 2) AS last_month_value,
       (sum(amount) FILTER (dates = 'last_year_month'))::DECIMAL(28, 2) AS last_year_value,
       this_month_value::DOUBLE / nullif(last_month_value, 0) - 1 AS month_change,
       this_month_value::DOUBLE / nullif(last_year_value, 0) - 1 AS year_change
FROM measures
GROUP BY account_id, channel_type, measure
