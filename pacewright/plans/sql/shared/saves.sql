-- The archive of saved publications.
SELECT account_id, report_kind AS period_kind, period_label, saved_at FROM report_archive
