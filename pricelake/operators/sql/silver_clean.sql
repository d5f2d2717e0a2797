SELECT * FROM (/*silver_rows*/)
