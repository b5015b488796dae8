WITH split AS (
    SELECT
        line_id,
        file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS has_six_fields,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM meter_csv_lines
    WHERE line_text NOT IN ('', 'reading_id,facility_id,local_hour,time_zone,load_kwh,ingested_at')
), judged AS (
    SELECT
        line_id,
        file_name,
        has_six_fields
            AND fields[1] IS NOT NULL
            AND fields[3] IS NOT DISTINCT FROM try_cast(fields[3] AS TIMESTAMP_S)::VARCHAR
            AND fields[6] IS NOT DISTINCT FROM try_cast(fields[6] AS TIMESTAMP_S)::VARCHAR
            AND coalesce(regexp_full_match(fields[5], '-?[0-9]+(\.[0-9]+)?'), true) AS is_sound,
        if(is_sound, fields, NULL) AS kept
    FROM split
)
SELECT
    line_id,
    file_name,
    kept[1] AS reading_id,
    kept[2] AS facility_id,
    kept[3]::TIMESTAMP AS local_hour,
    kept[4] AS time_zone,
    kept[5]::DOUBLE AS load_kwh,
    kept[6]::TIMESTAMP AS ingested_at,
    NOT is_sound AS malformed,
    bool_and(is_sound) OVER (PARTITION BY file_name) AS file_accepted
FROM judged
