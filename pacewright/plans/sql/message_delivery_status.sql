WITH answers AS (
    SELECT DISTINCT *,
           CASE WHEN http_status = 200 AND json_valid(response_body) THEN response_body END AS answer
    FROM message_receipts
)
SELECT receipt_id, account_id, report_kind AS period_kind, period_label, sent_at, http_status,
       try_cast(answer ->> 'errcode' AS BIGINT) AS errcode, answer ->> 'errmsg' AS errmsg,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status <> 200 THEN 'http_error' WHEN errcode IS NULL THEN 'unreadable_answer'
            WHEN errcode = 0 THEN 'delivered' WHEN errcode = 310000 THEN 'refused'
            ELSE 'service_error' END AS outcome
FROM answers
