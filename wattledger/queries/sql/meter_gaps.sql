SELECT
    facility_id,
    lag(present) OVER (PARTITION BY facility_id ORDER BY present) + INTERVAL 1 HOUR
        AS gap_start_utc,
    present AS gap_end_utc,
    date_diff('hour', gap_start_utc, gap_end_utc) AS missing_hours
FROM (
    SELECT DISTINCT facility_id, date_trunc('hour', hour_utc) AS present
    FROM facility_load
    WHERE facility_id IS NOT NULL AND hour_utc IS NOT NULL
)
QUALIFY missing_hours > 0
