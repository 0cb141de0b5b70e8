WITH source AS (
    SELECT account_id, as_of, day AS dates, if(category = 'spending', spending, price) AS value,
           CASE WHEN category = 'spending' THEN 'spend'
                WHEN category = 'price' AND channel_type = '广告' THEN 'ad_price'
                WHEN category = 'price' AND channel_type = '自然' THEN 'or_price' END AS series
    FROM {{extract_rows}} JOIN {{as_of_days}} USING (period_kind, account_id)
    WHERE period_kind = 'daily' AND train_mode AND day <= as_of AND series IS NOT NULL
), every_day AS (
    SELECT account_id, series, unnest(generate_series(min(dates), max(as_of), INTERVAL 1 DAY))::DATE AS dates
    FROM source GROUP BY account_id, series
)
SELECT account_id, series, dates, coalesce(sum(value), 0)::DECIMAL(28, 2) AS amount,
       count(as_of) AS source_rows
FROM every_day LEFT JOIN source USING (account_id, series, dates)
GROUP BY ALL
