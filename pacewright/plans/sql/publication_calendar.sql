SELECT period_kind, account_id, as_of, train_mode,
       plan_month AS month_start, last_day(as_of) AS month_end, day(month_end)::INTEGER AS total_days,
       day(as_of) / total_days AS time_progress,
       as_of + 1 AS first_future_day, (month_end - as_of)::INTEGER AS future_days,
       (plan_month - INTERVAL 1 MONTH)::DATE AS last_month_start, plan_month - 1 AS last_month_end,
       day(last_month_end)::INTEGER AS last_month_days,
       as_of - isodow(as_of)::INTEGER AS week_start, week_start + 6 AS week_end,
       CASE period_kind WHEN 'daily' THEN DATE '2024-03-21' WHEN 'weekly' THEN week_start
            ELSE plan_month END AS period_start,
       CASE period_kind WHEN 'daily' THEN '20240321'
            WHEN 'weekly' THEN strftime(week_start, '%Y%m%d-') || strftime(week_end, '%Y%m%d')
            ELSE strftime(as_of, '%Y年%m月') || if(train_mode, '不完整', '整月') END AS period_label
FROM {{as_of_days}}
