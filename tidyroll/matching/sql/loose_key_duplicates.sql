-- uses: roster_keeping_no_email
SELECT kind, row_no, fellow_id,
       translate(regexp_replace(exact, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose_key,
       count(*) OVER alike AS group_size, min(row_no) OVER alike AS first_row_no
FROM (
    SELECT row_no, fellow_id, unnest(['fellow_id', 'email']) AS kind, unnest([fellow_id, email]) AS exact
    FROM roster_keeping_no_email
)
WHERE loose_key != ''
WINDOW alike AS (PARTITION BY kind, loose_key)
QUALIFY group_size > 1
