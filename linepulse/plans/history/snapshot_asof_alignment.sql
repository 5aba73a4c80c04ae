SELECT msisdn, base.dt AS base_dt, p_segment, arpu,
    voice.dt AS voice_dt, (DATE '2025-06-15' - voice.dt)::INTEGER AS voice_age_days, call_drop_ratio_2g,
    usage.dt AS data_dt, (DATE '2025-06-15' - usage.dt)::INTEGER AS data_age_days,
    data_traffic, dl_throughput_4g
FROM (SELECT DISTINCT ON (msisdn) * FROM ${valid_subscriber_records}
      WHERE dt <= DATE '2025-06-15' - 60 ORDER BY dt DESC) AS base
LEFT JOIN (SELECT DISTINCT ON (msisdn) * FROM ${valid_voice_records}
           WHERE dt <= DATE '2025-06-15' ORDER BY dt DESC) AS voice USING (msisdn)
LEFT JOIN (SELECT DISTINCT ON (msisdn) * FROM ${valid_data_records}
           WHERE dt <= DATE '2025-06-15' ORDER BY dt DESC) AS usage USING (msisdn)
