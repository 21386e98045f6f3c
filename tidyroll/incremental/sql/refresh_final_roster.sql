-- uses: final_roster
WITH early AS (
    SELECT * FROM standardised_phones WHERE submitted_at < TIMESTAMPTZ '2025-09-22 06:00:00+00'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY fellow_id, week)
), enrolled AS (
    SELECT f.row_no, f.fellow_id, phone_std, email
    FROM clean_roster f LEFT JOIN early r ON f.fellow_id IS NOT DISTINCT FROM r.fellow_id AND phone_std IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.row_no ORDER BY week DESC NULLS LAST) = 1
), earlier_roster AS (
    SELECT * FROM (SELECT * FROM enrolled QUALIFY row_no = min(row_no) OVER (PARTITION BY email))
    QUALIFY phone_std IS NULL OR row_no = min(row_no) OVER (PARTITION BY phone_std)
)
SELECT row_no, coalesce(o.fellow_id, n.fellow_id) AS fellow_id,
       CASE WHEN o.row_no IS NULL THEN 'insert' WHEN n.row_no IS NULL THEN 'delete'
            WHEN o.phone_std IS DISTINCT FROM n.phone_std OR o.email IS DISTINCT FROM n.email THEN 'update'
       END AS change,
       o.phone_std AS old_phone, o.email AS old_email, n.phone_std AS new_phone, n.email AS new_email
FROM earlier_roster o FULL JOIN final_roster n USING (row_no)
WHERE change IS NOT NULL
