-- Artists with every English name of their partner's live production malls.
WITH mall_names AS (
    SELECT bizpartnerid, try_cast(unnest(i18n) AS JSON) AS name
    FROM master_ro
    WHERE kind = 'mall' AND profile = 'prod' AND deletedat IS NULL
)
SELECT a._id AS artist_id, a.name AS artist_name, a.bizpartnerid AS partner_id, (n.name ->> 'text') AS partner_nm
FROM master_ro a
LEFT JOIN mall_names n ON n.bizpartnerid = a.bizpartnerid AND (n.name ->> 'type') = 'EN'
WHERE a.kind = 'artist'
