SELECT * EXCLUDE (load_date), min(load_date) AS first_load_date FROM filled_keywords GROUP BY ALL
