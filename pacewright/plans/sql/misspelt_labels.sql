WITH used AS (
    SELECT account_id, spending, price, unnest(['channel_type', 'channel_name', 'region']) AS dimension,
           unnest([channel_type, channel_name, region]) AS label
    FROM {{detail_rows}}
), spellings AS (
    SELECT account_id, unnest(['channel_name', 'region']) AS dimension,
           unnest([channel_name, region]) AS meant
    FROM {{sheet_rows}} WHERE is_line
    UNION ALL
    SELECT DISTINCT account_id, 'channel_type', unnest(['广告', '自然']) FROM daily_extract
), known AS (
    SELECT *, lower(regexp_replace(meant, '[\s\pZ]', '', 'g')) AS folded
    FROM (SELECT *, count(*) AS uses FROM spellings GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY account_id, dimension, folded ORDER BY uses DESC, meant) = 1
)
SELECT account_id, dimension, label, meant, count(*) AS row_count,
       coalesce(sum(spending), 0)::DECIMAL(28, 2) AS spending,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price
FROM (SELECT *, lower(regexp_replace(label, '[\s\pZ]', '', 'g')) AS folded FROM used)
JOIN known USING (account_id, dimension, folded)
WHERE label <> meant
GROUP BY ALL
