-- One row per line of network_voice; lines whose rows differ are left out.
SELECT *
FROM (SELECT DISTINCT * FROM network_voice WHERE msisdn IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY msisdn) = 1
