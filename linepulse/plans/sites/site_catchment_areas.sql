WITH RECURSIVE ends AS (
    SELECT unnest([h09toh16_site, h01toh08_site]) AS site_id, unnest([h01toh08_site, h09toh16_site]) AS other
    FROM ${kept_locations}
),
linked AS (SELECT site_id, other FROM ends WHERE site_id <> other GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT DISTINCT site_id, site_id AS reached FROM ends WHERE site_id IS NOT NULL
    UNION
    SELECT reach.site_id, other FROM reach JOIN linked ON linked.site_id = reached
)
SELECT site_id, min(reached) AS area_id, count(*) AS area_sites,
    (SELECT count(*) FROM linked WHERE linked.site_id = reach.site_id) AS links
FROM reach
GROUP BY site_id
