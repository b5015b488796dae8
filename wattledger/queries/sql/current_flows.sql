SELECT
    upper(regexp_replace(from_region, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS sender,
    upper(regexp_replace(to_region, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS receiver,
    hour_utc,
    last(transfer_mwh ORDER BY ingested_at NULLS FIRST, reading_id) AS mwh
FROM grid_transfers
GROUP BY sender, receiver, hour_utc
HAVING mwh > 0 AND sender IS DISTINCT FROM receiver
