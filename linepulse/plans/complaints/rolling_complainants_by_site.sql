WITH sited AS (SELECT * FROM ${technical_tickets} LEFT JOIN ${line_sites} USING (msisdn))
SELECT site_id, end_dt, count(*) AS tickets, count(DISTINCT msisdn) AS complainants
FROM sited JOIN (SELECT DISTINCT dt AS end_dt FROM sited) ON dt BETWEEN end_dt - 30 AND end_dt
GROUP BY ALL
