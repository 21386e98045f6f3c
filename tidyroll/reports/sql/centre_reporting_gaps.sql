-- uses: clean_weekly_log
WITH expected AS (
    SELECT DISTINCT alc_code, cohort_number, unnest(range(1, 13)) AS week_number
    FROM clean_weekly_log WHERE alc_code != 'UNKNOWN' AND cohort_number IS NOT NULL
), absent AS (
    SELECT *, week_number - row_number() OVER (PARTITION BY alc_code, cohort_number ORDER BY week_number) AS stretch
    FROM expected ANTI JOIN clean_weekly_log USING (alc_code, cohort_number, week_number)
)
SELECT alc_code, cohort_number, min(week_number) AS from_week, max(week_number) AS to_week, count(*) AS weeks_missing
FROM absent GROUP BY alc_code, cohort_number, stretch
