WITH saved AS (
    SELECT DISTINCT account_id, period_kind,
           CASE WHEN period_kind = 'daily' AND regexp_full_match(period_label, '[0-9]{8}')
                  OR period_kind = 'weekly' AND regexp_full_match(period_label, '[0-9]{8}-[0-9]{8}')
                    THEN try_strptime(left(period_label, 8), '%Y%m%d')
                WHEN period_kind = 'monthly' AND regexp_full_match(period_label, '[0-9]{4}年[0-9]{2}月整月')
                    THEN try_strptime(period_label, '%Y年%m月整月') END::DATE AS period_start
    FROM {{saves}}
), neighbours AS (
    SELECT account_id, period_kind, period_start AS last_saved,
           lead(period_start) OVER (PARTITION BY account_id, period_kind ORDER BY period_start) AS next_saved,
           coalesce(next_saved, CASE period_kind WHEN 'daily' THEN DATE '2024-03-21'
                                WHEN 'weekly' THEN DATE '2024-03-17' ELSE DATE '2024-03-01' END) AS break_end
    FROM saved WHERE period_start IS NOT NULL
)
SELECT * EXCLUDE (break_end),
       CASE period_kind WHEN 'daily' THEN break_end - last_saved
               WHEN 'weekly' THEN (break_end - last_saved) // 7
               ELSE date_diff('month', last_saved, break_end) END::INTEGER - 1 AS periods_skipped
FROM neighbours
WHERE periods_skipped > 0
