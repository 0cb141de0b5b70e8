WITH checked AS (
    SELECT *,
           CASE WHEN category IN ('price', 'spending') THEN day IS NOT NULL
                WHEN category = 'month_amount' THEN elapsed_days IS NOT NULL
                WHEN category = 'weekly' AND period_kind <> 'monthly'
                    THEN regexp_full_match(coalesce(dates, ''), '[0-9]{8}-[0-9]{8}')
                WHEN period_kind = 'daily' THEN CASE WHEN category = 'daily' THEN day IS NOT NULL END
                WHEN category IN ('this_month', 'last_month', 'last_year_month') THEN day IS NOT NULL
                WHEN category = 'now_month'
                    THEN coalesce(dates, '') IN ('this_month', 'last_month', 'last_year_month') END AS fits
    FROM {{extract_rows}}
)
SELECT period_kind, account_id, category, count(fits) > 0 AS is_used, count(*) AS row_count,
       count(*) FILTER (NOT fits) AS bad_dates
FROM checked
GROUP BY ALL
