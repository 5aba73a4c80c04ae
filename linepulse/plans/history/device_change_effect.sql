WITH observed AS (
    SELECT msisdn, dt, screen_type, dl_throughput_4g AS speed, data_traffic AS traffic
    FROM ${valid_subscriber_records} JOIN ${valid_data_records} USING (msisdn, dt)
    WHERE screen_type IN ('Smartphone', 'Feature Phone', 'Tablet', 'IoT Device') AND speed > 0 AND traffic > 0
), moves AS (
    SELECT b.screen_type AS device_before, a.screen_type AS device_after, count(*) AS lines,
        geomean(a.speed / b.speed) AS speed_ratio, geomean(a.traffic / b.traffic) AS traffic_ratio,
        var_samp(ln(a.speed / b.speed)) / lines AS speed_variance,
        var_samp(ln(a.traffic / b.traffic)) / lines AS traffic_variance
    FROM observed b JOIN observed a USING (msisdn)
    WHERE b.dt = DATE '2025-05-31' AND a.dt = DATE '2025-06-30' GROUP BY 1, 2
)
SELECT m.device_before, m.device_after, m.lines,
    m.speed_ratio, m.speed_ratio / kept.speed_ratio AS speed_effect,
    if(m.device_after = m.device_before, NULL, exp(1.96 * sqrt(m.speed_variance + kept.speed_variance)))
        AS speed_margin,
    m.traffic_ratio, m.traffic_ratio / kept.traffic_ratio AS traffic_effect,
    if(m.device_after = m.device_before, NULL, exp(1.96 * sqrt(m.traffic_variance + kept.traffic_variance)))
        AS traffic_margin
FROM moves m LEFT JOIN moves kept ON kept.device_before = m.device_before AND kept.device_after = m.device_before
