SELECT date_trunc('week', c.dt)::DATE AS week_start, s.dt IS NOT NULL AS known_line, screen_type, p_segment,
    count(*) AS tickets, count(*) FILTER (sr_classification = 'Technical') AS technical_tickets,
    count(DISTINCT c.msisdn) AS complainants
FROM (SELECT * FROM complaints WHERE msisdn IS NOT NULL AND dt IS NOT NULL) c
ASOF LEFT JOIN ${valid_subscriber_records} s ON c.msisdn = s.msisdn AND c.dt >= s.dt
GROUP BY ALL
