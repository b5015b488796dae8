WITH evenings AS (
    SELECT facility_id, region, hour_utc::DATE AS date_utc, sum(load_mwh) AS mwh
    FROM $join_facility_region
    WHERE hour_utc::TIME IN ('18:00:00', '19:00:00', '20:00:00') AND load_mwh >= 0
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT
    facility_id,
    region,
    count(*) AS compared_days,
    sum(mwh) AS evening_mwh,
    sum(mwh * (baseline_co2_kg_per_mwh - best_co2_kg_per_mwh)) AS illustrative_co2_difference_kg
FROM evenings
JOIN $cleaner_windows USING (region, date_utc)
WHERE baseline_co2_kg_per_mwh IS NOT NULL
GROUP BY facility_id, region
