-- Each update once, with `day` where `dates` is a valid day.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dates >= '0001'
            THEN try_cast(dates AS DATE) END AS day
FROM daily_updates
