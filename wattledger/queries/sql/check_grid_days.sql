SELECT region, hour_utc::DATE AS date_utc, count(hour_utc) AS distinct_hours
FROM $grid_intensity_hourly
GROUP BY ALL
HAVING distinct_hours <> 24
