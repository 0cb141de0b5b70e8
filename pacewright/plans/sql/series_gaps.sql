WITH missing AS (
    SELECT *, dates - (row_number() OVER (PARTITION BY account_id, series ORDER BY dates))::INTEGER AS run
    FROM {{training_series}} WHERE source_rows = 0
)
SELECT account_id, series, min(dates) AS gap_start, max(dates) AS gap_end, count(*)::INTEGER AS gap_days,
       max(dates) = as_of AS reaches_as_of
FROM missing JOIN {{daily_as_of}} USING (account_id)
GROUP BY account_id, series, run, as_of
