-- Applies every rule to every document, in no particular order.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [
            line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
), windows AS (
    SELECT
        number,
        start,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW in_text AS (PARTITION BY number ORDER BY start)
    QUALIFY phrase IS NOT NULL
), covered AS (
    SELECT number, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1)
), repeats AS (
    SELECT number, count(DISTINCT place) AS places FROM covered GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (
        base_failed
        OR 100 * n_dup_lines > 40 * len(lines)
        OR 100 * n_symbols > 20 * n_words
        OR 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > 30 * n_words
        OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 50 * word_chars
        OR word_chars > 15 * n_words
    ) AS kept
FROM texts LEFT JOIN repeats USING (number)
