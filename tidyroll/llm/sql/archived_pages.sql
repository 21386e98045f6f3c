WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest FROM pages
), ranked AS (
    SELECT *, unhex(digest)::BIT::VARCHAR AS bits, row_number() OVER copies AS turn,
           first_value(page_id) OVER copies AS original
    FROM payloads WINDOW copies AS (PARTITION BY digest ORDER BY page_id NULLS LAST, url NULLS FIRST)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda digit:
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', substr(bits, 5 * digit + 1, 5)::BIT::INTEGER + 1, 1)
       ), '') AS payload_digest,
       if(turn = 1, 'response', 'revisit') AS record_type,
       if(turn = 1, NULL, original) AS refers_to
FROM ranked
