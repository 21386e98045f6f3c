-- uses: identity_crosswalk
SELECT r.row_no, survivor_id, r.fellow_id AS original_id, cohort_number, week, phone_std, email, rating,
       count(*) OVER answers AS merged
FROM clean_responses r
JOIN clean_roster f ON f.fellow_id IS NOT DISTINCT FROM r.fellow_id
JOIN identity_crosswalk x ON x.row_no = f.row_no
WINDOW answers AS (PARTITION BY survivor_id, cohort_number, week)
QUALIFY r.row_no = min(r.row_no) OVER answers
