-- uses: roster_keeping_no_email
SELECT cohort_number, week, count(*) AS fellows, count(row_no) AS respondents, count(phone_std) AS with_phone,
       count(row_no) / count(*) AS response_rate
FROM (
    SELECT fellow_id, cohort_number, unnest(range(1, 13)) AS week
    FROM roster_keeping_no_email WHERE fellow_id IS NOT NULL AND cohort_number IS NOT NULL
) LEFT JOIN clean_responses USING (fellow_id, week)
GROUP BY cohort_number, week
