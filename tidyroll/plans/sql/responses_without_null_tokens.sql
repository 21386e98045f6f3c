-- uses: null_token_list
SELECT * REPLACE (
    CASE WHEN fellow_id NOT IN (FROM null_token_list) THEN fellow_id END AS fellow_id,
    CASE WHEN phone_number NOT IN (FROM null_token_list) THEN phone_number END AS phone_number,
    CASE WHEN email NOT IN (FROM null_token_list) THEN email END AS email,
    CASE WHEN reflection NOT IN (FROM null_token_list) THEN reflection END AS reflection)
FROM survey
