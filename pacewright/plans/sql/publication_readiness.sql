WITH senders AS (
    SELECT DISTINCT period_kind, account_id, true AS has_extract FROM {{extract_rows}}
), expected AS (
    SELECT unnest(['daily', 'weekly', 'monthly']) AS period_kind, account_id FROM ad_accounts
)
SELECT period_kind, account_id, as_of, (DATE '2024-03-22' - as_of)::INTEGER AS age_days,
       CASE WHEN has_extract IS NULL THEN 'no_extract'
            WHEN as_of IS NULL THEN 'no_valid_day'
            WHEN age_days > CASE period_kind WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 ELSE 31 END THEN 'stale'
            WHEN month_no IS NULL THEN 'no_plan'
            WHEN NOT train_mode AND as_of < last_day(as_of) THEN 'no_history'
            ELSE 'ready' END AS status
FROM expected
FULL JOIN senders USING (period_kind, account_id)
LEFT JOIN {{as_of_days}} USING (period_kind, account_id)
LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
