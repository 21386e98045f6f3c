WITH raw_rows AS (
    SELECT 'fellows' AS dataset, to_json(t) AS fields FROM fellows t
    UNION ALL SELECT 'alc', to_json(t) FROM alc t
    UNION ALL SELECT 'survey', to_json(t) FROM survey t
    UNION ALL SELECT 'employer', to_json(t) FROM employer t
), raw_columns AS (
    SELECT 'fellows' AS dataset, column_name, column_type FROM (DESCRIBE fellows)
    UNION ALL SELECT 'alc', column_name, column_type FROM (DESCRIBE alc)
    UNION ALL SELECT 'survey', column_name, column_type FROM (DESCRIBE survey)
    UNION ALL SELECT 'employer', column_name, column_type FROM (DESCRIBE employer)
), cells AS (
    SELECT dataset, column_name, column_type = 'VARCHAR' AS is_text, fields, (fields ->> column_name) AS value,
           regexp_replace(value, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped,
           count(value) OVER (PARTITION BY dataset, column_name, value) AS copies
    FROM raw_columns LEFT JOIN raw_rows USING (dataset)
    WHERE column_name != 'row_no'
)
SELECT dataset, column_name, count(fields) AS row_count, count(fields) - count(value) AS "nulls",
       count(DISTINCT value) AS distinct_values, max(copies) AS top_count,
       CASE WHEN is_text THEN count(*) FILTER (stripped = '') END AS blanks,
       CASE WHEN is_text THEN count(*) FILTER (stripped NOT IN ('', value)) END AS padded,
       CASE WHEN is_text THEN max(length(value)) END AS max_length
FROM cells GROUP BY dataset, column_name, is_text
