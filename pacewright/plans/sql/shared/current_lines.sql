-- The plan lines of the daily extract's as-of month.
SELECT * FROM {{sheet_rows}} JOIN {{daily_as_of}} USING (account_id, plan_month) WHERE is_line
