SELECT site_id, date_trunc('week', dt)::DATE AS week_start,
    count(*) AS row_count, count(DISTINCT msisdn) AS approx_lines
FROM network_data_history LEFT JOIN ${line_sites} USING (msisdn)
WHERE msisdn IS NOT NULL AND dt IS NOT NULL AND data_traffic > 0
GROUP BY ALL
