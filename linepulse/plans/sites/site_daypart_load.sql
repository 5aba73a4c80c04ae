SELECT site_id,
    count(DISTINCT msisdn) FILTER (site_id = h09toh16_site) AS day_lines,
    count(DISTINCT msisdn) FILTER (site_id = h17toh00_site) AS evening_lines,
    count(DISTINCT msisdn) FILTER (site_id = h01toh08_site) AS night_lines,
    count(DISTINCT msisdn) AS any_lines,
    CASE WHEN day_lines >= evening_lines AND day_lines >= night_lines THEN 'day'
         WHEN evening_lines >= night_lines THEN 'evening' ELSE 'night' END AS busiest
FROM (SELECT *, unnest([h09toh16_site, h17toh00_site, h01toh08_site]) AS site_id FROM device_location)
WHERE msisdn IS NOT NULL AND site_id IS NOT NULL
GROUP BY site_id
