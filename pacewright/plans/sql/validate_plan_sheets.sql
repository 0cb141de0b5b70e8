WITH marked AS (
    SELECT *, channel_name IS DISTINCT FROM '月流水' AS is_line,
           channel_name IS NOT NULL AND region IS NOT NULL AS is_labelled,
           row_number() OVER (PARTITION BY account_id, plan_year, sheet_name, channel_name, region
                              ORDER BY row_no) AS occurrence
    FROM plan_rows
)
SELECT account_id, plan_year, sheet_name,
       regexp_full_match(sheet_name, '([1-9]|1[0-2])月') AS is_month,
       count(*) FILTER (NOT is_line) AS gross_rows,
       count(*) FILTER (is_line) AS line_count,
       count(*) FILTER (is_line AND NOT is_labelled) AS unlabelled_lines,
       count(*) FILTER (is_line AND is_labelled AND occurrence > 1) AS repeated_lines,
       count(*) FILTER (is_line AND (month_spend < 0 OR month_ndev < 0 OR month_price < 0)) AS negative_lines,
       coalesce(sum(month_spend) FILTER (is_line) > 0, false) AS has_budget,
       first(month_price ORDER BY row_no) FILTER (NOT is_line) IS NOT NULL AS has_gross_target,
       is_month AND has_budget AND has_gross_target AND gross_rows = 1
           AND unlabelled_lines + repeated_lines + negative_lines = 0 AS is_valid
FROM marked
GROUP BY account_id, plan_year, sheet_name
