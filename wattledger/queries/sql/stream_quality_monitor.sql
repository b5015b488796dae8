SELECT
    date_trunc('hour', ingested_at) AS arrival_hour_utc,
    count(*) AS readings,
    count(*) FILTER (reading.facility_id IS NULL OR hour_utc IS NULL OR load_kwh IS NULL)
        AS null_readings,
    count(*) FILTER (load_kwh < 0) AS negative_readings,
    count(reading.facility_id) - count(facilities.facility_id) AS unknown_facility_readings,
    count(*) FILTER (ingested_at - hour_utc > INTERVAL 24 HOUR) AS late_readings
FROM facility_load AS reading
LEFT JOIN facilities ON facilities.facility_id = reading.facility_id
GROUP BY ALL
