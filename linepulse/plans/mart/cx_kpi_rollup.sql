-- Every combination of a line's rows is spelt out here, which is what the job avoids.
WITH combinations AS (
    SELECT *
    FROM (SELECT *, coalesce(dt - line_subscription_date, 1e9) AS tenure FROM subscribers)
    JOIN ${tenure_buckets} ON tenure BETWEEN fewest_days AND most_days
    LEFT JOIN (SELECT msisdn, coalesce(h09toh16_site, h17toh00_site, h01toh08_site) AS site_id
               FROM device_location) USING (msisdn)
    LEFT JOIN network_voice USING (msisdn)
    LEFT JOIN network_data USING (msisdn)
    LEFT JOIN (SELECT msisdn, true AS churned FROM churn_label) USING (msisdn)
    LEFT JOIN (SELECT msisdn, bool_or(sr_classification = 'Technical') AS technical
               FROM complaints GROUP BY msisdn) USING (msisdn)
)
SELECT site_id, screen_type, p_segment, if(technical, 'Technical', NULL) AS sr_classification, tenure_bucket,
    count(DISTINCT msisdn) AS total_subs,
    count(DISTINCT msisdn) FILTER (technical) AS total_technical_complaints,
    count(DISTINCT msisdn) FILTER (churned) AS total_churned_users,
    avg(arpu) AS avg_arpu,
    sum(voice_traffic) AS total_voice_traffic,
    avg(call_success_ratio_2g) AS avg_call_success_2g,
    avg(volte_success_ratio) AS avg_volte_success,
    avg(call_drop_ratio_2g) AS avg_call_drop_2g,
    avg(volte_drop_ratio) AS avg_volte_drop,
    sum(data_traffic) / 8388608 AS total_data_gb,
    sum(dl_traffic_4g) / 8388608 AS total_dl_4g_gb,
    sum(dl_traffic_5g) / 8388608 AS total_dl_5g_gb,
    avg(dl_throughput_4g) AS avg_dl_throughput_4g,
    avg(dl_throughput_5g) AS avg_dl_throughput_5g
FROM combinations
GROUP BY ALL
