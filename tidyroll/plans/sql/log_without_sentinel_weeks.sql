SELECT * FROM alc WHERE week_number IS DISTINCT FROM 99
