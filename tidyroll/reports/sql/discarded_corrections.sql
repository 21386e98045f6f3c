-- uses: clean_responses
SELECT fellow_id, week, k.row_no AS kept_row_no, k.phone_std AS kept_phone, c.row_no AS correction_row_no,
       c.phone_std AS correction_phone, count(*) OVER answers AS repeats,
       if(k.phone_std IS NULL, 'recovered', 'changed') AS kind
FROM clean_responses k JOIN standardised_phones c USING (fellow_id, week)
WHERE c.row_no > k.row_no
WINDOW answers AS (PARTITION BY k.row_no)
QUALIFY c.row_no = max(c.row_no) FILTER (c.phone_std IS NOT NULL) OVER answers
    AND c.phone_std IS DISTINCT FROM k.phone_std
