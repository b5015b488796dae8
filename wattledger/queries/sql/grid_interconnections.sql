WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([sender, receiver]) AS near, unnest([receiver, sender]) AS far
    FROM $current_flows
    WHERE sender IN (SELECT region FROM grid_regions)
        AND receiver IN (SELECT region FROM grid_regions)
), reachable AS (
    SELECT region, region AS other FROM grid_regions
    UNION
    SELECT region, far FROM reachable JOIN links ON near = other
)
SELECT region, min(other) AS system_id, count(*) AS system_regions
FROM reachable
GROUP BY region
