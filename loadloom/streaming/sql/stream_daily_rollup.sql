SELECT * EXCLUDE (change_type) FROM {{daily_load_refresh}}
