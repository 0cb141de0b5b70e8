WITH last_days AS (
    SELECT account_id, max(dates) AS as_of, max(prev_date) AS prev_date FROM {{day_over_day}} GROUP BY ALL
), changes AS (
    SELECT account_id, channel_name, region, campaign, as_of, prev_date,
           coalesce(sum(d.spending) FILTER (day = as_of), 0)::DECIMAL(28, 2) AS spending,
           coalesce(sum(d.spending) FILTER (day = prev_date), 0)::DECIMAL(28, 2) AS prev_spending
    FROM {{detail_rows}} d JOIN last_days USING (account_id)
    WHERE prev_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (spending - prev_spending)::DECIMAL(28, 2) AS spend_change,
       (rank() OVER (PARTITION BY account_id ORDER BY abs(spending - prev_spending) DESC))::INTEGER AS rank_no
FROM changes
WHERE spending <> prev_spending
QUALIFY rank_no <= 5
