SELECT * FROM fellows QUALIFY row_no = min(row_no) OVER (PARTITION BY fellow_id)
