-- Every field of every upload, unquoted. The header is record 0 and positions count from 1.
WITH files AS (
    SELECT file_id, dataset, regexp_extract_all(
        regexp_replace(content, '^\x{feff}', '') || chr(10),
        '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?[,\r\n]|"(?:[^"]|"")*$') AS tokens
    FROM csv_files
), tokens AS (
    SELECT file_id, dataset, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM files
), lines AS (
    SELECT *, regexp_full_match(token, '"(?:[^"]|"")*') AS unclosed, token[:-2] AS raw,
           count(*) FILTER (NOT suffix(token, ',')) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1 OR NOT regexp_full_match(raw, '[ \t]*')
)
SELECT file_id, dataset, unclosed,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line ORDER BY token_no) AS position,
       CASE WHEN prefix(raw, '"')
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                 || regexp_replace(raw, '^"(?:[^"]|"")*"?', '')
            ELSE raw END AS field
FROM filled
