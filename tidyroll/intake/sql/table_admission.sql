SELECT 'fellows' AS dataset, count(*) AS row_count,
       count(fellow_id || state || alc_code || cohort_number || track || enrollment_date || completion_status
             || certification_status) AS complete_rows
FROM fellows
UNION ALL SELECT 'alc', count(*), count(week_number || alc_code || state) FROM alc
UNION ALL SELECT 'survey', count(*), count(fellow_id || week || phone_number || email) FROM survey
UNION ALL SELECT 'employer', count(*), count(alc_code) FROM employer
