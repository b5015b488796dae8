-- Follows CO2 along ever longer paths of transfers, until what is left no longer matters.
WITH RECURSIVE nodes AS (
    FROM $grid_intensity_hourly
    WHERE region IS NOT NULL AND hour_utc IS NOT NULL
        AND estimated_co2_kg IS NOT NULL AND generation_mwh > 0
), flows AS (
    SELECT flow.*, nodes.region IS NOT NULL AS is_traced
    FROM $current_flows AS flow
    LEFT JOIN nodes ON nodes.region = sender AND nodes.hour_utc = flow.hour_utc
), balances AS (
    SELECT
        nodes.*,
        coalesce(sum(mwh) FILTER (is_traced), 0) AS traced_import_mwh,
        coalesce(sum(mwh) FILTER (NOT is_traced), 0) AS untraced_import_mwh
    FROM nodes
    LEFT JOIN flows ON receiver = region AND flows.hour_utc = nodes.hour_utc
    GROUP BY ALL
), parts AS (
    SELECT region, hour_utc, estimated_co2_kg / (generation_mwh + traced_import_mwh) AS part
    FROM balances
    UNION ALL
    SELECT receiver, flows.hour_utc, sum(part * mwh / (generation_mwh + traced_import_mwh))
    FROM parts
    JOIN flows ON sender = parts.region AND flows.hour_utc = parts.hour_utc
    JOIN balances ON balances.region = receiver AND balances.hour_utc = flows.hour_utc
    WHERE abs(part) > 1e-15 AND isfinite(part)
    GROUP BY ALL
)
SELECT
    region,
    hour_utc,
    production_co2_kg_per_mwh,
    traced_import_mwh,
    untraced_import_mwh,
    sum(part) AS consumption_co2_kg_per_mwh
FROM balances
JOIN parts USING (region, hour_utc)
GROUP BY ALL
