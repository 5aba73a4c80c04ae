SELECT msisdn, days.dt,
    count(*) FILTER (usage.dt < days.dt) AS days_before,
    count(*) FILTER (usage.dt > days.dt) AS days_after,
    avg(dl_throughput_4g) FILTER (usage.dt < days.dt) AS throughput_before,
    avg(dl_throughput_4g) FILTER (usage.dt > days.dt) AS throughput_after,
    throughput_after / throughput_before AS recovery_ratio
FROM (SELECT DISTINCT * FROM ${technical_tickets}) AS days JOIN ${valid_data_records} AS usage USING (msisdn)
WHERE dl_throughput_4g > 0 AND abs(usage.dt - days.dt) <= 7
GROUP BY msisdn, days.dt
HAVING days_before > 0 AND days_after > 0
