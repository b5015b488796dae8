-- Each page's longest fitting rule. The verdicts from the link graph are not stated.
WITH rules (domain, prefix) AS (
    VALUES
        ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
        ('com', '/fr/'), ('com', '/de/')
), tails AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS tail
    FROM pages
), located AS (
    SELECT
        page_id,
        translate(
            regexp_split_to_array(tail, '[/?#]')[1],
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_split_to_array(tail[length(host) + 1:], '[?#]')[1] AS path
    FROM tails
)
SELECT
    *,
    (
        SELECT max_by(domain || prefix, length(domain || prefix))
        FROM rules
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ) AS rule
FROM located
