SELECT DISTINCT ON (days.msisdn, days.dt)
    days.*, voice.dt AS measured_dt, (days.dt - voice.dt)::INTEGER AS age_days,
    call_success_ratio_2g, call_drop_ratio_2g
FROM (SELECT msisdn, dt, count(*) AS tickets FROM ${technical_tickets} GROUP BY ALL) AS days
LEFT JOIN ${valid_voice_records} AS voice ON voice.msisdn = days.msisdn AND voice.dt <= days.dt
ORDER BY voice.dt DESC
