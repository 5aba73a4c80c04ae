WITH profiles AS ${subscriber_cx_profile}
SELECT site_id,
    count(*) AS subs,
    avg(sign(technical_tickets)) AS complaint_rate,
    avg(churned::INTEGER) AS churn_rate,
    avg((msisdn IN (SELECT msisdn FROM ${kept_voice}))::INTEGER) AS voice_coverage,
    avg((msisdn IN (SELECT msisdn FROM ${kept_data}))::INTEGER) AS data_coverage,
    avg(volte_drop_ratio) AS avg_volte_drop,
    avg(call_drop_ratio_2g) AS avg_call_drop_2g,
    avg(dl_throughput_4g) AS avg_dl_throughput_4g,
    complaint_rate / (SELECT nullif(avg(sign(technical_tickets)), 0) FROM profiles) AS complaint_index
FROM profiles
GROUP BY site_id
