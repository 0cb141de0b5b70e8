-- The rows of the plan sheets that are named after a month.
SELECT *,
       try_cast(rtrim(sheet_name, '月') AS INTEGER) AS month_no,
       make_date(plan_year, month_no, 1) AS plan_month,
       channel_name IS DISTINCT FROM '月流水' AS is_line
FROM plan_rows
WHERE regexp_full_match(sheet_name, '([1-9]|1[0-2])月')
