WITH flows AS (
    SELECT h01toh08_site AS night_site, h09toh16_site AS day_site,
        count(*) AS line_count, sum(data_traffic) / 8388608 AS data_gb
    FROM ${kept_locations} LEFT JOIN ${kept_data} USING (msisdn)
    WHERE h01toh08_site IS NOT NULL AND h09toh16_site IS NOT NULL
    GROUP BY ALL
)
SELECT flows.night_site, flows.day_site, flows.line_count,
    flows.line_count / sum(flows.line_count) OVER (PARTITION BY flows.night_site) AS share_of_origin,
    flows.line_count - coalesce(back.line_count, 0) AS net_lines,
    flows.data_gb
FROM flows LEFT JOIN flows AS back ON back.night_site = flows.day_site AND back.day_site = flows.night_site
