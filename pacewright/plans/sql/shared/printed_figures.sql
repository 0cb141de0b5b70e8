-- Per account, `text` maps each figure of the digest to the way it is printed.
WITH gross AS (
    SELECT account_id, first(price ORDER BY row_no) AS gross
    FROM {{gross_revenue_rows}} WHERE period_kind = 'daily' GROUP BY ALL
), figures AS (
    SELECT *
    FROM {{month_to_date_kpis}}
    JOIN {{latest_day_snapshot}} USING (account_id, as_of)
    JOIN {{daily_as_of}} USING (account_id, as_of)
    JOIN (SELECT account_id, dates AS as_of, lag(spending) OVER (PARTITION BY account_id ORDER BY dates) AS before
          FROM {{day_over_day}}) USING (account_id, as_of)
    LEFT JOIN gross USING (account_id)
    LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
), amounts AS (
    SELECT account_id, name,
           CASE WHEN name = 'gross' THEN if(value > 10000, 'W', '')
                WHEN name LIKE 'cumulate%' THEN if(value > 1000, 'k', '')
                WHEN name LIKE 'price%' THEN '' ELSE 'k' END AS suffix,
           value * CASE suffix WHEN 'W' THEN 0.0001 WHEN 'k' THEN 0.001 ELSE 1.0 END AS number,
           if(regexp_matches(name, '^(price|num_dev)') AND name <> 'num_dev_bu', 1, 2) AS places
    FROM figures UNPIVOT INCLUDE NULLS (value FOR name IN (
        gross, cumulate_all_price, cumulate_or_price, cumulate_ad_price, cumulate_spend,
        price_all, price_or, price_ad, spend_all,
        num_dev_all, num_dev_or, num_dev_bu, num_dev_core, num_dev_or_core, num_dev_ad_core))
), fractions AS (
    -- Each ratio is (a / b) / (c / d), here in whole cents.
    SELECT account_id, name, (a * 100)::HUGEINT * nullif(d * 100, 0)::HUGEINT AS above,
           nullif((b * 100)::HUGEINT * (c * 100)::HUGEINT, 0) AS below
    FROM figures, LATERAL (VALUES
        ('gross_complete', gross, amount_target, 1, 1),
        ('cumulate_all_roi', cumulate_all_price, cumulate_spend, 1, 1),
        ('cumulate_ad_roi', cumulate_ad_price, cumulate_spend, 1, 1),
        ('roi_complete', cumulate_all_price, cumulate_spend, month_price_target, month_spend_target),
        ('ad_roi_complete', cumulate_ad_price, cumulate_spend, ad_price_target, month_spend_target),
        ('price_complete', cumulate_all_price, month_price_target, 1, 1),
        ('or_price_complete', cumulate_or_price, or_price_target, 1, 1),
        ('ad_price_complete', cumulate_ad_price, ad_price_target, 1, 1),
        ('spend_complete', cumulate_spend, month_spend_target, 1, 1),
        ('change', abs(spend_all - before), abs(before), 1, 1),
        ('or_share', num_dev_or, num_dev_all, 1, 1),
        ('bu_share', num_dev_bu, num_dev_all, 1, 1),
        ('core_share', num_dev_core, num_dev_all, 1, 1)) AS parts(name, a, b, c, d)
), ratios AS (
    -- Cut off after three decimals, which rounds the same. A fourth keeps the sign of a tiny ratio.
    SELECT account_id, name, '%' AS suffix,
           (above // below * 1000000 + above % below * 100000 // below * 10 + sign(above) * sign(below))
               ::DECIMAL(33, 0) * 0.0001 AS number,
           if(name LIKE '%complete', 1, 2) AS places
    FROM fractions
), printed AS (
    SELECT account_id, name, if(number < 0, '-', ' ')
           || if(places = 1, round(abs(number), 1)::VARCHAR, round(abs(number), 2)::VARCHAR) || suffix AS text
    FROM (FROM amounts UNION ALL FROM ratios)
)
SELECT account_id, map(list(name), list(coalesce(text, 'n/a'))) AS text FROM printed GROUP BY account_id
