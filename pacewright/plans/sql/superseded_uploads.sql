WITH uploads AS (
    SELECT * EXCLUDE (content), suffix(file_name, '.xlsx') AS is_workbook, split_part(file_name, '.', 1) AS stem
    FROM landing_files
    WHERE regexp_full_match(file_name, 'data_(daily|weekly|monthly)\.(csv|xlsx)|投放计划与目标\.xlsx')
), chosen AS (
    SELECT * FROM uploads
    QUALIFY row_number() OVER (
        PARTITION BY account_id, stem ORDER BY is_workbook DESC, modified_at DESC, file_id DESC) = 1
)
SELECT account_id, u.file_id, u.file_name, u.modified_at, c.file_id AS chosen_file_id,
       CASE WHEN c.is_workbook AND NOT u.is_workbook THEN 'workbook'
            WHEN c.modified_at = u.modified_at THEN 'higher_id' ELSE 'later_upload' END AS beaten_by,
       u.modified_at > c.modified_at AS is_newer
FROM uploads u JOIN chosen c USING (account_id, stem)
WHERE u.file_id <> c.file_id
