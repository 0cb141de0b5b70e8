SELECT account_id, week_no, ['本周', '前一周', '前两周', '前三周', '前四周'][week_no + 1] AS week_category,
       week_start, act_weeks, plan_month
FROM {{published_weeks}}
WHERE period_kind = 'weekly'
