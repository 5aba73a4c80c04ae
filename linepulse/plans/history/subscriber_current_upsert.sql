SELECT * EXCLUDE (record_id, loaded_at), record_id, min(dt) OVER (PARTITION BY msisdn) AS first_dt
FROM ${valid_subscriber_records}
QUALIFY dt = max(dt) OVER (PARTITION BY msisdn)
