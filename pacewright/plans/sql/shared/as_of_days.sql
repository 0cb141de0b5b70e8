-- Each extract's as-of day and mode.
SELECT period_kind, account_id,
       max(day) FILTER (CASE WHEN period_kind = 'daily' THEN category = 'daily'
                             ELSE category IN ('this_month', 'last_month', 'last_year_month') END) AS as_of,
       date_trunc('month', as_of)::DATE AS plan_month,
       count(*) FILTER (category = 'price') > 0 AS train_mode
FROM {{extract_rows}}
GROUP BY period_kind, account_id
HAVING as_of IS NOT NULL
