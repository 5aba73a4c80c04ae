SELECT msisdn, site_id, line_type, screen_type, p_segment,
    (base.dt - line_subscription_date)::INTEGER AS tenure_days,
    arpu, voice_traffic, volte_success_ratio, volte_drop_ratio, call_success_ratio_2g, call_drop_ratio_2g,
    data_traffic / 8388608 AS data_gb, dl_throughput_4g, dl_throughput_5g,
    (SELECT count(*) FROM complaints WHERE complaints.msisdn = base.msisdn) AS tickets,
    (SELECT count(*) FROM complaints WHERE complaints.msisdn = base.msisdn AND sr_classification = 'Technical')
        AS technical_tickets,
    EXISTS (SELECT 1 FROM churn_label WHERE churn_label.msisdn = base.msisdn) AS churned
FROM ${kept_subscribers} AS base
LEFT JOIN ${line_sites} USING (msisdn)
LEFT JOIN ${kept_voice} USING (msisdn)
LEFT JOIN ${kept_data} USING (msisdn)
