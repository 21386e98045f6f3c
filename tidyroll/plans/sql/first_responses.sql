SELECT * FROM survey QUALIFY row_no = min(row_no) OVER (PARTITION BY fellow_id, week)
