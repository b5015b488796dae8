SELECT reading_id, facility_id, hour_utc, load_kwh / 1000 AS load_mwh, ingested_at
FROM facility_load
