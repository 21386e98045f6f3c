-- uses: clean_roster, offered_contacts
WITH RECURSIVE held AS (
    SELECT * FROM (SELECT DISTINCT f.row_no, kind, value FROM clean_roster f JOIN offered_contacts USING (fellow_id))
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT a.row_no, b.row_no AS neighbour FROM held a JOIN held b USING (kind, value)
), reached(row_no, origin) AS (
    SELECT row_no, row_no FROM clean_roster WHERE fellow_id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (row_no) WHERE origin < neighbour
)
SELECT row_no, fellow_id, min(origin) AS cluster_row_no, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached JOIN clean_roster USING (row_no)
GROUP BY row_no, fellow_id
