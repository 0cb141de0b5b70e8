-- The rows of all three extracts, with `day` where `dates` is a valid day.
SELECT *,
       CASE WHEN regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dates >= '0001'
            THEN try_cast(dates AS DATE) END AS day,
       CASE WHEN regexp_full_match(dates, '[0-9]{1,2}(\.0)?')
            THEN try_cast(dates AS INTEGER) END AS elapsed_days
FROM (SELECT 'daily' AS period_kind, * FROM daily_extract
      UNION ALL BY NAME SELECT 'weekly' AS period_kind, * FROM weekly_extract
      UNION ALL BY NAME SELECT 'monthly' AS period_kind, * FROM monthly_extract)
