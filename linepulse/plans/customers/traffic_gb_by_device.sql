SELECT screen_type, p_segment,
    count(*) AS subs,
    count(usage.msisdn) AS covered_subs,
    count(*) FILTER (dl_traffic_5g > 0) AS subs_on_5g,
    sum(greatest(data_traffic, 0)) / 8388608 AS total_data_gb,
    sum(greatest(dl_traffic_4g, 0)) / 8388608 AS total_dl_4g_gb,
    sum(greatest(dl_traffic_5g, 0)) / 8388608 AS total_dl_5g_gb,
    total_dl_5g_gb / nullif(total_dl_4g_gb + total_dl_5g_gb, 0) AS share_5g,
    sum(dl_throughput_4g * dl_traffic_4g) FILTER (dl_throughput_4g > 0 AND dl_traffic_4g > 0)
        / sum(dl_traffic_4g) FILTER (dl_throughput_4g > 0 AND dl_traffic_4g > 0) AS weighted_throughput_4g
FROM ${kept_subscribers} LEFT JOIN ${kept_data} AS usage USING (msisdn)
GROUP BY screen_type, p_segment
