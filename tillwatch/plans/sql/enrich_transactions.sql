SELECT * FROM $silver_rows(silver_core)
