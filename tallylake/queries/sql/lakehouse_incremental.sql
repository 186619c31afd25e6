SELECT * FROM "+object_totals"
