-- The last correction per line and day of network_data_history.
SELECT *
FROM network_data_history
WHERE msisdn IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msisdn, dt ORDER BY record_id DESC) = 1
