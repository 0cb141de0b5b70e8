WITH behind AS (
    SELECT *, day(last_day(as_of)) AS total_days,
           (2 * (month_price_target * 100)::HUGEINT * day(as_of) + total_days)
               // (2 * total_days) AS due_cents,
           (due_cents::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS due_price,
           (due_price - cumulate_all_price)::DECIMAL(28, 2) AS shortfall
    FROM {{month_to_date_kpis}} JOIN {{sheet_targets}} USING (account_id)
    LEFT JOIN ad_accounts USING (account_id)
    WHERE plan_month = date_trunc('month', as_of) AND month_price_target > 0
)
SELECT account_id, studio, plan_month AS month_start,
       (row_number() OVER (PARTITION BY studio, plan_month
                           ORDER BY shortfall DESC, account_id))::INTEGER AS rank_no,
       as_of, month_price_target AS price_target, cumulate_all_price, due_price, shortfall
FROM behind
WHERE shortfall > 0
QUALIFY rank_no <= 5
