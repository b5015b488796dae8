SELECT facility_id, hour_utc, count(*) AS occurrences
FROM facility_load
GROUP BY ALL
HAVING occurrences > 1
