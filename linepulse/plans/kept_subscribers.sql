-- One row per line of subscribers; lines whose rows differ are left out.
SELECT *
FROM (SELECT DISTINCT * FROM subscribers WHERE msisdn IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY msisdn) = 1
