SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
