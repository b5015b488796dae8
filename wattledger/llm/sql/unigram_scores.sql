-- Each document's score under the smoothed unigrams of the training documents.
-- The fold is a CRC-32 of the ID's digits, computed bit by bit; 3988292384 is its polynomial.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number,
        doc_id,
        flatten([
            [(ascii(digit) >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ]) AS bits,
        list_reduce(
            list_prepend(4294967295, bits),
            lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384)
        ) AS remainder,
        doc_id IS NULL OR xor(remainder, 4294967295) % 10 = 0 AS held_out,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), tokens AS (
    SELECT number, doc_id, held_out, unnest(list_append(words, 'the end')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS n, n + 0.1::DOUBLE * (count(*) + 1) AS mass FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (SELECT mass FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY number, doc_id, held_out
