SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM employer GROUP BY ALL
