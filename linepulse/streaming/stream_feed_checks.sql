SELECT loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(*) FILTER (msisdn IS NULL OR dt IS NULL) AS null_key_rows,
    count(msisdn) - count(base.msisdn) AS orphan_rows,
    count(*) FILTER (data_traffic < 0 OR dl_traffic_4g < 0 OR dl_traffic_5g < 0 OR dl_throughput_4g < 0
        OR dl_throughput_5g < 0) AS negative_rows,
    count(*) FILTER (loaded_at::DATE - dt > 1) AS late_rows,
    max(loaded_at::DATE - dt)::INTEGER AS max_lag_days
FROM network_data_history LEFT JOIN (SELECT DISTINCT msisdn FROM subscribers) AS base USING (msisdn)
GROUP BY ALL
