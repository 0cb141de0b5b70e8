WITH texts AS (
    SELECT 'daily' AS period_kind, COLUMNS(*)::VARCHAR FROM daily_extract
    UNION ALL BY NAME SELECT 'weekly' AS period_kind, COLUMNS(*)::VARCHAR FROM weekly_extract
    UNION ALL BY NAME SELECT 'monthly' AS period_kind, COLUMNS(*)::VARCHAR FROM monthly_extract
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (period_kind, account_id, row_no, category))
    INTO NAME column_name VALUE cell
)
SELECT period_kind, category, column_name,
       column_name IN ('dates', 'channel_type', 'spending', 'num_dev', 'num_rech_dev', 'price')
           OR period_kind = 'daily' AND regexp_full_match(
               column_name, 'channel_name|region|campaign|cum_(rech_ndev|price)_week[1-5]') AS is_declared,
       CASE WHEN period_kind = 'daily' AND category = 'daily'
                 AND NOT regexp_full_match(column_name, 'cum_(rech_ndev|price)_week[1-5]') THEN 'daily_detail'
            WHEN period_kind = 'daily' AND category = 'weekly' AND column_name NOT IN ('num_rech_dev', 'price')
              OR period_kind = 'weekly' AND category = 'weekly' THEN 'weekly_cohorts'
            WHEN period_kind <> 'daily' AND category = 'now_month' THEN 'same_period_totals'
            WHEN period_kind <> 'daily' AND category IN ('this_month', 'last_month', 'last_year_month')
                 AND column_name IN ('dates', 'channel_type', 'spending', 'num_dev', 'price') THEN 'period_daily'
       END AS published_in,
       count(DISTINCT account_id) AS accounts, count(*) AS filled_rows
FROM cells
GROUP BY ALL
