-- uses: identity_clusters
SELECT cluster_row_no, cluster_size, first(fellow_id ORDER BY f.row_no) AS fellow_id,
       first(full_name ORDER BY f.row_no) FILTER (full_name != '') AS full_name,
       first(birth_date ORDER BY f.row_no) FILTER (birth_date != '') AS birth_date,
       first(state ORDER BY f.row_no) FILTER (state != '') AS state,
       coalesce(first(alc_code ORDER BY f.row_no) FILTER (alc_code NOT IN ('', 'UNKNOWN')), 'UNKNOWN') AS alc_code,
       min(enrollment_date) AS enrollment_date,
       first(phone_std ORDER BY submitted_at DESC NULLS LAST, r.row_no DESC)
           FILTER (phone_std IS NOT NULL) AS phone_std,
       first(email ORDER BY submitted_at DESC NULLS LAST, r.row_no DESC)
           FILTER (email IS NOT NULL) AS email
FROM identity_clusters JOIN clean_roster f USING (fellow_id) LEFT JOIN clean_responses r USING (fellow_id)
GROUP BY cluster_row_no, cluster_size
