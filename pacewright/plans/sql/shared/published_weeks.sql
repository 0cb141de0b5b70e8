-- Each extract's five published weeks and the month whose plan governs each.
SELECT period_kind, account_id, n::INTEGER AS week_no,
       as_of - (isodow(as_of) + 7 * n)::INTEGER AS week_start,
       strftime(week_start, '%Y%m%d-') || strftime(week_start + 6, '%Y%m%d') AS act_weeks,
       CASE WHEN a.plan_month - week_start > 3 THEN (a.plan_month - INTERVAL 1 MONTH)::DATE
            ELSE a.plan_month END AS plan_month
FROM {{as_of_days}} a, range(5) weeks(n)
