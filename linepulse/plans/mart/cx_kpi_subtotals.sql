SELECT grouping(site_id, screen_type, p_segment)::INTEGER AS rollup_level, site_id, screen_type, p_segment,
    count(*) AS subs,
    count(*) FILTER (technical_tickets > 0) AS technical_subs,
    count(*) FILTER (churned) AS churned_subs,
    avg(arpu) AS avg_arpu,
    avg(dl_throughput_4g) AS avg_dl_throughput_4g,
    sum(data_gb) AS total_data_gb
FROM ${subscriber_cx_profile}
GROUP BY CUBE (site_id, screen_type, p_segment)
HAVING count(*) > 0
