WITH numbered AS (
    SELECT
        region,
        hour_utc::DATE AS date_utc,
        hour_utc,
        production_co2_kg_per_mwh AS intensity,
        row_number() OVER (PARTITION BY region ORDER BY hour_utc) AS place
    FROM $grid_intensity_hourly
    WHERE hour_utc IS NOT NULL
)
SELECT
    opening.region,
    opening.date_utc,
    n::INTEGER AS window_hours,
    opening.hour_utc AS start_hour_utc,
    max(inside.hour_utc) AS last_hour_utc,
    count(*)::INTEGER AS observed_hours,
    count(inside.intensity)::INTEGER AS matched_hours,
    list_sum(list(inside.intensity ORDER BY inside.intensity)) / matched_hours
        AS mean_co2_kg_per_mwh,
    matched_hours = n AND last_hour_utc - opening.hour_utc = to_hours(n - 1) AS is_complete
FROM numbered AS opening, generate_series(1, 6) AS durations (n), numbered AS inside
WHERE inside.region IS NOT DISTINCT FROM opening.region
    AND inside.date_utc = opening.date_utc
    AND inside.place - opening.place BETWEEN 0 AND n - 1
GROUP BY opening.region, opening.date_utc, n, opening.hour_utc
