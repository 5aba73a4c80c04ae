-- One row for each row of the six sources; `content` stands for the whole row.
SELECT 'subscribers' AS source_name, msisdn, dt, to_json(subscribers)::VARCHAR AS content FROM subscribers
UNION ALL SELECT 'device_location', msisdn, NULL, to_json(device_location)::VARCHAR FROM device_location
UNION ALL SELECT 'network_voice', msisdn, dt, to_json(network_voice)::VARCHAR FROM network_voice
UNION ALL SELECT 'network_data', msisdn, dt, to_json(network_data)::VARCHAR FROM network_data
UNION ALL SELECT 'complaints', msisdn, dt, to_json(complaints)::VARCHAR FROM complaints
UNION ALL SELECT 'churn_label', msisdn, dt, to_json(churn_label)::VARCHAR FROM churn_label
