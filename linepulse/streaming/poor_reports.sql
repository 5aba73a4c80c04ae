SELECT * FROM network_voice_history
WHERE msisdn IS NOT NULL AND dt IS NOT NULL AND call_drop_ratio_2g > 0.03 AND call_drop_ratio_2g <= 1
