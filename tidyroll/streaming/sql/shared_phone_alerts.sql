-- uses: standardised_phones
SELECT row_no, phone_std, fellow_id, submitted_at, lag(row_no) OVER phone AS previous_row_no,
       lag(fellow_id) OVER phone AS previous_fellow_id
FROM standardised_phones
WHERE fellow_id IS NOT NULL AND submitted_at IS NOT NULL AND phone_std IS NOT NULL
WINDOW phone AS (PARTITION BY phone_std ORDER BY submitted_at, row_no)
QUALIFY previous_fellow_id != fellow_id AND lag(submitted_at) OVER phone + INTERVAL 168 HOUR >= submitted_at
