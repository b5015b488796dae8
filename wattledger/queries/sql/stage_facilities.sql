SELECT * REPLACE (
    regexp_replace(facility_name, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS facility_name,
    upper(regexp_replace(region, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS region,
    regexp_replace(owner_name, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS owner_name
)
FROM facilities
