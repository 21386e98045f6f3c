-- uses: roster_keeping_no_email
WITH by_email AS (
    SELECT row_no, fellow_id, if(email IS NULL, row_no, min(row_no) OVER (PARTITION BY email)) AS stand_in
    FROM roster_with_contacts
)
SELECT e.row_no, e.fellow_id, coalesce(p.row_no, s.row_no) AS survivor_row_no,
       if(p.row_no IS NULL, s.fellow_id, p.fellow_id) AS survivor_id,
       CASE WHEN survivor_row_no = e.row_no THEN 'none' WHEN survivor_row_no = stand_in THEN 'email'
            WHEN stand_in = e.row_no THEN 'phone' ELSE 'email_then_phone' END AS via
FROM by_email e
JOIN roster_with_contacts s ON s.row_no = stand_in
LEFT JOIN roster_keeping_no_email p ON p.phone_std = s.phone_std
