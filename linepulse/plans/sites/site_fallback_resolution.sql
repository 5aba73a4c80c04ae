SELECT coalesce(h09toh16_site, h17toh00_site, h01toh08_site) AS site_id,
    CASE WHEN h09toh16_site IS NOT NULL THEN 'h09toh16_site' WHEN h17toh00_site IS NOT NULL THEN 'h17toh00_site'
         WHEN h01toh08_site IS NOT NULL THEN 'h01toh08_site' ELSE 'none' END AS resolved_from,
    count(*) AS row_count,
    count(DISTINCT msisdn) AS msisdns,
    count(*) FILTER (list_unique([h09toh16_site, h17toh00_site, h01toh08_site]) > 1) AS disagreeing_rows
FROM device_location
GROUP BY ALL
