WITH saved AS (
    SELECT DISTINCT account_id, period_kind, period_label AS label FROM {{saves}}
), candidates AS (
    SELECT account_id, period_kind, period_label, n::INTEGER AS back,
           CASE WHEN n = 0 THEN period_label
                WHEN period_kind = 'daily' THEN strftime(period_start - back, '%Y%m%d')
                WHEN period_kind = 'weekly' AND n <= 5
                    THEN strftime(week_start - 7 * back, '%Y%m%d-') || strftime(week_end - 7 * back, '%Y%m%d')
                WHEN period_kind = 'monthly' AND n = 1
                    THEN if(train_mode, strftime(last_month_start, '%Y年%m月整月'), strftime(as_of, '%Y年%m月不完整'))
           END AS label
    FROM {{publication_calendar}}, range(17) periods(n)
)
SELECT account_id, period_kind, period_label,
       arg_min(s.label, back) FILTER (back > 0) AS previous_label,
       min(back) FILTER (back > 0 AND s.label IS NOT NULL) AS periods_back,
       count(s.label) FILTER (back = 0) > 0 AS already_saved
FROM candidates LEFT JOIN saved s USING (account_id, period_kind, label)
GROUP BY ALL
