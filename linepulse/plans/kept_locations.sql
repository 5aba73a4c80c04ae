-- One row per line of device_location; lines whose rows differ are left out.
SELECT *
FROM (SELECT DISTINCT * FROM device_location WHERE msisdn IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY msisdn) = 1
