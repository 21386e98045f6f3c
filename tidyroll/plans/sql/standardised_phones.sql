WITH compact AS (
    SELECT *, regexp_replace(phone_number, '[\p{Z}\t-\r\x1c-\x1f\x85().-]', '', 'g') AS digits FROM survey
), dialled AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(regexp_replace(digits, '^\+', ''), '^00', ''), '^0', '234') AS digits)
    FROM compact
), prefixed AS (
    SELECT * REPLACE (CASE WHEN starts_with(digits, '234') THEN digits ELSE '234' || digits END AS digits) FROM dialled
)
SELECT * EXCLUDE (digits), CASE WHEN regexp_full_match(digits, '234[0-9]{10}') THEN digits END AS phone_std
FROM prefixed
