SELECT msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) AS site_id
FROM ${kept_locations}
