SELECT site_id, dt,
    count(*) AS reporting_lines,
    sum(data_traffic) / 8388608 AS total_data_gb,
    avg(dl_throughput_4g) AS avg_dl_throughput_4g,
    avg(dl_throughput_5g) AS avg_dl_throughput_5g
FROM ${valid_data_records} LEFT JOIN ${line_sites} USING (msisdn)
GROUP BY ALL
