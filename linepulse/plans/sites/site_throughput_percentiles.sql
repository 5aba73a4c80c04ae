SELECT site_id, technology, count(*) AS measured_lines,
    quantile_cont(speed, 0.1) AS p10, quantile_cont(speed, 0.5) AS p50, quantile_cont(speed, 0.9) AS p90
FROM (
    SELECT site_id, unnest(['4G', '5G']) AS technology, unnest([dl_throughput_4g, dl_throughput_5g]) AS speed
    FROM ${kept_data} LEFT JOIN ${line_sites} USING (msisdn)
)
WHERE speed >= 0
GROUP BY ALL
