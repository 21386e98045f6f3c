-- uses: clean_weekly_log, clean_engagements
SELECT 'alc' AS dataset, row_no, min(row_no) OVER alike AS first_row_no, count(*) OVER alike AS copies, alc_code
FROM clean_weekly_log
WINDOW alike AS (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no))))
QUALIFY row_no > first_row_no
UNION ALL
SELECT 'employer', row_no, min(row_no) OVER same AS first_row_no, count(*) OVER same, alc_code
FROM clean_engagements
WINDOW same AS (PARTITION BY row(*COLUMNS(* EXCLUDE (row_no))))
QUALIFY row_no > first_row_no
