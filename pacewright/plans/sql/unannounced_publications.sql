WITH saved AS (
    SELECT account_id, period_kind, period_label, max(saved_at) AS last_saved_at
    FROM {{saves}} WHERE period_label IS NOT NULL GROUP BY ALL
)
SELECT s.*, count(receipt_id) AS attempts, max(sent_at) AS last_sent_at,
       last(outcome ORDER BY sent_at, receipt_id) AS last_outcome
FROM saved s LEFT JOIN {{message_delivery_status}} USING (account_id, period_kind, period_label)
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'delivered') = 0
