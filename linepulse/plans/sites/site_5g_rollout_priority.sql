WITH sites AS (
    SELECT site_id, count(*) AS lines_without_5g, sum(dl_traffic_4g) AS traffic,
        sum(dl_traffic_4g / dl_throughput_4g) AS waiting
    FROM ${kept_data} JOIN ${line_sites} USING (msisdn)
    WHERE site_id IS NOT NULL AND dl_traffic_4g > 0 AND dl_throughput_4g > 0 AND (dl_traffic_5g > 0) IS NOT TRUE
    GROUP BY site_id
)
SELECT row_number() OVER longest_first AS priority, site_id, lines_without_5g, traffic / 8388608 AS dl_4g_gb,
    traffic / waiting AS effective_throughput, waiting / sum(waiting) OVER () AS share_of_waiting,
    sum(waiting) OVER longest_first / sum(waiting) OVER () AS cumulative_share
FROM sites WINDOW longest_first AS (ORDER BY waiting DESC, site_id)
