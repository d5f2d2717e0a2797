SELECT * FROM (/*gold_history_rows*/)
