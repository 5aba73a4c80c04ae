SELECT DISTINCT ON (msisdn) msisdn, dt, call_success_ratio_2g, call_drop_ratio_2g, record_id
FROM ${valid_voice_records}
ORDER BY dt DESC
