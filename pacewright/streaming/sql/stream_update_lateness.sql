SELECT time_bucket(INTERVAL 1 HOUR, updated_at, 'UTC') AS hour_start, count(*) AS updates,
       count(*) FILTER (is_deleted) AS deletions, count(*) FILTER (day IS NULL) AS bad_days,
       count(*) FILTER (lag_days > 1) AS late_updates, max(lag_days)::INTEGER AS max_lag_days
FROM (SELECT *, (updated_at AT TIME ZONE 'UTC')::DATE - day AS lag_days FROM {{dated_updates}})
GROUP BY ALL
