-- Each sheet's targets, keyed by the first day of its month.
SELECT *, make_date(plan_year, month_no, 1) AS plan_month FROM {{plan_targets}}
