-- uses: final_roster
SELECT f.row_no, f.fellow_id,
       CASE WHEN count(r.row_no) = 0 THEN 'no_response' WHEN count(r.phone_std) = 0 THEN 'no_valid_phone'
            ELSE 'no_email' END AS reason,
       count(r.row_no) AS responses,
       first(r.email ORDER BY r.week DESC NULLS LAST) FILTER (r.email IS NOT NULL) AS other_email,
       f.row_no NOT IN (SELECT row_no FROM final_roster) AS removed
FROM roster_with_contacts f LEFT JOIN clean_responses r ON f.fellow_id IS NOT DISTINCT FROM r.fellow_id
WHERE f.email IS NULL
GROUP BY f.row_no, f.fellow_id
