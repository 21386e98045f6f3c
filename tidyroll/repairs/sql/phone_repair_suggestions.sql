-- uses: clean_responses
WITH rewritten AS (
    SELECT row_no, unnest(range(5)) AS caution,
           unnest(['decimal_suffix', 'bracketed_zero', 'first_of_several', 'lookalike_digits', 'digits_only'])
               AS repair,
           unnest([regexp_replace(phone_number, '\.0$', ''),
                   replace(phone_number, '(0)', ''),
                   regexp_extract(phone_number, '^[^,;]*'),
                   translate(phone_number, '０１２３４５６７８９Oo', '012345678900'),
                   regexp_replace(phone_number, '[^0-9]', '', 'g')]) AS phone
    FROM clean_responses
), best AS (
    SELECT row_no, repair, '234' || regexp_replace(
               regexp_replace(phone, '[\p{Z}\t-\r\x1c-\x1f\x85().-]', '', 'g'), '^\+?(00)?(0|234)?', '') AS suggestion
    FROM rewritten
    WHERE regexp_full_match(suggestion, '[0-9]{13}')
    QUALIFY caution = min(caution) OVER (PARTITION BY row_no)
)
SELECT row_no, fellow_id, phone_number, repair, suggestion,
       EXISTS (FROM clean_responses k WHERE k.fellow_id = r.fellow_id AND k.phone_std = suggestion) AS confirmed
FROM clean_responses r LEFT JOIN best USING (row_no)
WHERE phone_number IS NOT NULL AND phone_std IS NULL
