WITH sums AS (
    SELECT account_id,
           coalesce(sum(spending) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS cumulate_spend,
           coalesce(sum(price) FILTER (channel_type IS NOT NULL), 0)::DECIMAL(28, 2) AS cumulate_all_price,
           coalesce(sum(price) FILTER (channel_type = '广告'), 0)::DECIMAL(28, 2) AS cumulate_ad_price,
           coalesce(sum(price) FILTER (channel_type = '自然'), 0)::DECIMAL(28, 2) AS cumulate_or_price
    FROM {{detail_rows}} GROUP BY ALL
)
SELECT account_id, as_of, cumulate_spend, cumulate_all_price, cumulate_ad_price, cumulate_or_price,
       cumulate_all_price::DOUBLE / nullif(cumulate_spend, 0) AS cumulate_all_roi,
       cumulate_ad_price::DOUBLE / nullif(cumulate_spend, 0) AS cumulate_ad_roi,
       cumulate_spend::DOUBLE / nullif(month_spend_target, 0) AS spend_complete,
       cumulate_all_price::DOUBLE / nullif(month_price_target, 0) AS price_complete,
       cumulate_all_roi / nullif(month_roi_target, 0) AS roi_complete,
       cumulate_ad_price::DOUBLE / nullif(ad_price_target, 0) AS ad_price_complete,
       cumulate_or_price::DOUBLE / nullif(or_price_target, 0) AS or_price_complete,
       cumulate_ad_roi / nullif(ad_roi_target, 0) AS ad_roi_complete
FROM {{daily_as_of}} JOIN sums USING (account_id) LEFT JOIN {{sheet_targets}} USING (account_id, plan_month)
