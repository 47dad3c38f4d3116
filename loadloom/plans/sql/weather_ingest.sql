SELECT * EXCLUDE (response_id, fetched_at) FROM {{stream_weather_upsert}}
