WITH records AS (
    SELECT 'subscriber_history' AS source_name, msisdn, dt, record_id, loaded_at FROM subscriber_history
    UNION ALL SELECT 'network_voice_history', msisdn, dt, record_id, loaded_at FROM network_voice_history
    UNION ALL SELECT 'network_data_history', msisdn, dt, record_id, loaded_at FROM network_data_history
), arrivals AS (
    SELECT source_name, dt, msisdn, min(loaded_at::DATE - dt)::INT AS lag, count(DISTINCT record_id) AS versions
    FROM records WHERE msisdn IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
)
SELECT source_name, dt, count(*) AS lines, count(*) FILTER (versions > 1) AS corrected_lines,
    avg((lag <= 1)::INT) AS on_time_share,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS days_to_95,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS days_to_99,
    max(lag) AS days_to_100
FROM arrivals GROUP BY source_name, dt
