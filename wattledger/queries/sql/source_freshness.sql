SELECT
    kind,
    asset,
    max(ingested_at) FILTER (ingested_at <= '2025-04-07 01:00:00') AS last_ingested_at,
    epoch(TIMESTAMP '2025-04-07 01:00:00' - last_ingested_at) / 3600 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'fresh' WHEN age_hours > 24 THEN 'stale' ELSE 'never' END
        AS status
FROM $expected_asset_readings
GROUP BY kind, asset
