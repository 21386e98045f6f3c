SELECT * FROM survey QUALIFY row_number() OVER (PARTITION BY fellow_id ORDER BY week DESC NULLS LAST, row_no) = 1
