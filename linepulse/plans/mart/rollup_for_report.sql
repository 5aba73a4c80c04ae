-- The mart for the one end date in the table `report`, which the caller defines.
WITH subscribers AS (SELECT * FROM ${valid_subscriber_records} WHERE dt = (SELECT end_date - 60 FROM report)),
network_voice AS (SELECT * FROM ${valid_voice_records} WHERE dt = (SELECT end_date FROM report)),
network_data AS (SELECT * FROM ${valid_data_records} WHERE dt = (SELECT end_date FROM report)),
device_location AS ${kept_locations},
complaints AS (SELECT * FROM complaints WHERE (SELECT end_date FROM report) - dt BETWEEN 0 AND 30),
churn_label AS (SELECT DISTINCT msisdn FROM churn_label WHERE dt = (SELECT end_date - 30 FROM report))
SELECT (SELECT end_date FROM report) AS end_date, * FROM ${cx_kpi_rollup}
