-- uses: audit_issues, audit_row_counts
SELECT 'SUCCESS' AS status, (SELECT count(*) FROM audit_issues) AS issues, * FROM audit_row_counts
