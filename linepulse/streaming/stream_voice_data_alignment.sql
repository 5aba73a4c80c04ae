SELECT msisdn, dt, voice.record_id AS voice_record_id, call_drop_ratio_2g,
    usage.record_id AS data_record_id, data_traffic, dl_throughput_4g
FROM ${valid_voice_records} AS voice FULL JOIN ${valid_data_records} AS usage USING (msisdn, dt)
