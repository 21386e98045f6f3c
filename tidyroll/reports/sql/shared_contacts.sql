-- uses: offered_contacts
WITH spans AS (
    SELECT kind, value, fellow_id, min(submitted_at) AS since, max(submitted_at) AS until
    FROM offered_contacts GROUP BY ALL
), clashes AS (
    SELECT DISTINCT kind, value, true AS found
    FROM spans a JOIN spans b USING (kind, value)
    WHERE a.fellow_id < b.fellow_id AND a.since <= b.until AND b.since <= a.until
)
SELECT kind, value, count(DISTINCT fellow_id) AS fellows, count(*) AS responses,
       arg_min(fellow_id, row_no) AS first_fellow_id, count(found) > 0 AS overlapping
FROM offered_contacts LEFT JOIN clashes USING (kind, value)
GROUP BY kind, value HAVING count(DISTINCT fellow_id) > 1
