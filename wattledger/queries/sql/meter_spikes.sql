SELECT facility_id, hour_utc, reading_id, load_mwh, median(load_mwh) OVER peers AS usual_mwh
FROM $latest_load
WHERE facility_id IS NOT NULL AND hour_utc IS NOT NULL AND load_mwh IS NOT NULL
WINDOW peers AS (PARTITION BY facility_id, hour(hour_utc))
QUALIFY count(*) OVER peers >= 7 AND usual_mwh > 0 AND load_mwh - 5 * usual_mwh > 1e-9
