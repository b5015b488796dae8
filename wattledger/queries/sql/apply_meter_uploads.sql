WITH uploads AS (
    SELECT
        converted.*,
        load_kwh,
        ingested_at,
        CASE
            WHEN status <> 'ok' THEN status
            WHEN hour_utc <> date_trunc('hour', hour_utc) THEN 'off_hour'
            WHEN converted.reading_id IN (SELECT reading_id FROM facility_load) THEN 'already_stored'
        END AS obstacle
    FROM $local_meter_hours_to_utc AS converted
    JOIN (
        SELECT DISTINCT ON (reading_id) reading_id, load_kwh, ingested_at
        FROM $import_meter_csv
        WHERE file_accepted
        ORDER BY line_id
    ) USING (reading_id)
), enlarged AS (
    FROM facility_load
    UNION ALL
    SELECT reading_id, facility_id, hour_utc, load_kwh, ingested_at FROM uploads WHERE obstacle IS NULL
), new_latest AS (WITH facility_load AS (FROM enlarged) FROM $latest_load),
new_daily AS (WITH facility_load AS (FROM enlarged) FROM $facility_emissions_daily)
SELECT
    uploads.reading_id,
    uploads.facility_id,
    uploads.hour_utc,
    uploads.load_mwh,
    coalesce(obstacle, if(winner.reading_id IS NULL, 'superseded', 'current')) AS outcome,
    earlier.reading_id AS replaced_reading_id,
    estimated_production_proxy_co2_kg AS day_co2_kg
FROM uploads
LEFT JOIN new_latest AS winner ON winner.reading_id = if(obstacle IS NULL, uploads.reading_id, NULL)
LEFT JOIN $latest_load AS earlier
    ON earlier.facility_id IS NOT DISTINCT FROM winner.facility_id
    AND earlier.hour_utc = winner.hour_utc
LEFT JOIN new_daily
    ON new_daily.facility_id IS NOT DISTINCT FROM winner.facility_id
    AND date_utc = winner.hour_utc::DATE
