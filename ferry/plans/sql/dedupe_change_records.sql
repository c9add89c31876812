-- One record per log position; redelivered copies are identical.
SELECT DISTINCT * FROM change_records
