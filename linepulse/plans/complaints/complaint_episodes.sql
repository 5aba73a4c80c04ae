WITH gaps AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY msisdn ORDER BY dt) AS gap
    FROM complaints WHERE msisdn IS NOT NULL AND dt IS NOT NULL
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (gap > 7) OVER (PARTITION BY msisdn ORDER BY dt))::INTEGER AS episode_no
    FROM gaps
)
SELECT msisdn, episode_no, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS tickets,
    count(*) FILTER (sr_classification = 'Technical') AS technical_tickets, count(DISTINCT dt) AS contact_days
FROM numbered
GROUP BY ALL
