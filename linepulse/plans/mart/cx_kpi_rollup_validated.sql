WITH subscribers AS ${accepted_subscribers},
device_location AS ${kept_locations},
network_voice AS ${kept_voice},
network_data AS ${kept_data},
churn_label AS (SELECT msisdn FROM (SELECT DISTINCT * FROM churn_label) GROUP BY msisdn HAVING count(*) = 1)
SELECT * FROM ${cx_kpi_rollup}
