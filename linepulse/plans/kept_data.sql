-- One row per line of network_data; lines whose rows differ are left out.
SELECT *
FROM (SELECT DISTINCT * FROM network_data WHERE msisdn IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY msisdn) = 1
