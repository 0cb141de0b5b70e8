SELECT account_id, unnest([7, 8, 9, 10]) AS line_no,
       unnest([
           format('昨日充值${}，其中自然充值${}，广告充值${};',
                  text['price_all'], text['price_or'], text['price_ad']),
           format('昨日花费${}，环比{}{};', text['spend_all'],
                  CASE WHEN spend_all_pct > 0 THEN '上升' WHEN spend_all_pct <= 0 THEN '下降' ELSE '' END,
                  text['change']),
           format('昨日量级{}，自然量级{}，自然占比{}；商务量级{}，商务占比{};', text['num_dev_all'],
                  text['num_dev_or'], text['or_share'], text['num_dev_bu'], text['bu_share']),
           format('昨日中东T1量级{}，中东T1量级占比{}，其中，自然中东T1量级{}，广告中东T1量级{}.',
                  text['num_dev_core'], text['core_share'], text['num_dev_or_core'], text['num_dev_ad_core'])
       ]) AS line_text
FROM {{printed_figures}} JOIN {{latest_day_snapshot}} USING (account_id)
