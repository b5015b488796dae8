-- Each source's target. Sources fill up in the order of their limit per unit of weight, and the
-- amount per unit of weight is the highest that any number of full sources leaves to the others.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT
        *,
        sum(source_size) OVER () AS total,
        total - sum(source_size) OVER not_full AS full_size,
        (1.5::DOUBLE * total - 2 * full_size) / sum(weight) OVER not_full AS level
    FROM sources
    WINDOW not_full AS (
        ORDER BY source_size / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
), targets AS (
    SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size) AS target
    FROM levels
)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
