WITH measured AS (SELECT * FROM ${valid_data_records} WHERE dl_throughput_4g > 0)
SELECT site_id,
    count(*) AS paired_lines,
    count(*) FILTER (later.dl_throughput_4g < earlier.dl_throughput_4g) AS slower_lines,
    avg(earlier.dl_throughput_4g) AS throughput_before,
    avg(later.dl_throughput_4g) AS throughput_after,
    throughput_after / throughput_before AS throughput_ratio,
    sum(earlier.data_traffic) / 8388608 AS data_gb_before,
    sum(later.data_traffic) / 8388608 AS data_gb_after
FROM measured AS earlier JOIN measured AS later USING (msisdn) LEFT JOIN ${line_sites} USING (msisdn)
WHERE earlier.dt = DATE '2025-05-31' AND later.dt = DATE '2025-06-30'
GROUP BY site_id
