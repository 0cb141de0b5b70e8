-- The daily extract's as-of day and mode.
SELECT * EXCLUDE (period_kind) FROM {{as_of_days}} WHERE period_kind = 'daily'
