-- Every typed state with its tidy form.
SELECT typed, array_to_string(list_transform(
           regexp_extract_all(
               regexp_replace(typed, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               '\p{L}+|\P{L}+|^$'),
           lambda run: CASE WHEN regexp_matches(run, '\p{L}') THEN upper(run[1]) || lower(run[2:]) ELSE run END
       ), '') AS tidy
FROM (SELECT state AS typed FROM fellows UNION SELECT state FROM alc)
