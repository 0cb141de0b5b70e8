SELECT account_id, plan_year, month_no,
       coalesce(sum(month_spend) FILTER (is_line), 0)::DECIMAL(28, 2) AS month_spend_target,
       coalesce(sum(month_ndev) FILTER (is_line), 0)::BIGINT AS month_ndev_target,
       coalesce(sum(month_price) FILTER (is_line), 0)::DECIMAL(28, 2) AS month_price_target,
       coalesce(sum(month_price) FILTER (is_line AND channel_name IS DISTINCT FROM '自然渠道'),
                0)::DECIMAL(28, 2) AS ad_price_target,
       (month_price_target - ad_price_target)::DECIMAL(28, 2) AS or_price_target,
       month_price_target::DOUBLE / nullif(month_spend_target, 0) AS month_roi_target,
       ad_price_target::DOUBLE / nullif(month_spend_target, 0) AS ad_roi_target,
       first(month_price ORDER BY row_no) FILTER (NOT is_line) AS amount_target
FROM {{sheet_rows}}
GROUP BY account_id, plan_year, month_no
