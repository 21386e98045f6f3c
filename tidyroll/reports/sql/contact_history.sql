-- uses: clean_responses
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY fellow_id ORDER BY week)
              - row_number() OVER (PARTITION BY fellow_id, phone_std, email ORDER BY week) AS island
    FROM clean_responses WHERE fellow_id IS NOT NULL AND week IS NOT NULL AND phone_std IS NOT NULL
)
SELECT fellow_id, row_number() OVER runs AS version, phone_std, email, min(week) AS from_week,
       lead(min(week)) OVER runs AS to_week, count(*) AS responses
FROM islands GROUP BY fellow_id, phone_std, email, island
WINDOW runs AS (PARTITION BY fellow_id ORDER BY min(week))
