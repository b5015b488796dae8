-- Tries every quarter-hour offset, and keeps the instants at which the clocks show the local time.
WITH readings AS (
    SELECT DISTINCT ON (reading_id) line.*, zones.name AS known_zone
    FROM $import_meter_csv AS line
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
    WHERE file_accepted
    ORDER BY line_id
), instants AS (
    SELECT known_zone, local_hour, list(local_hour - to_minutes(shift)) AS utc_times
    FROM
        (SELECT DISTINCT known_zone, local_hour FROM readings),
        generate_series(-720, 840, 15) AS offsets (shift)
    WHERE timezone(known_zone, timezone('UTC', local_hour - to_minutes(shift))) = local_hour
    GROUP BY ALL
)
SELECT
    reading_id,
    facility_id,
    local_hour,
    time_zone,
    list_min(utc_times) AS hour_utc,
    load_kwh / 1000 AS load_mwh,
    CASE
        WHEN local_hour IS NULL THEN 'no_time'
        WHEN known_zone IS NULL THEN 'unknown_zone'
        WHEN utc_times IS NULL THEN 'skipped'
        WHEN len(utc_times) > 1 THEN 'ambiguous'
        ELSE 'ok'
    END AS status
FROM readings
LEFT JOIN instants USING (known_zone, local_hour)
