SELECT msisdn,
    count(*) AS tickets,
    count(*) FILTER (sr_classification = 'Technical') AS technical_tickets,
    count(*) FILTER (sr_classification = 'Billing') AS billing_tickets,
    count(*) FILTER (sr_classification = 'Other') AS other_tickets,
    tickets - technical_tickets - billing_tickets - other_tickets AS unclassified_tickets,
    min(dt) AS first_dt,
    max(dt) AS last_dt
FROM complaints
WHERE msisdn IS NOT NULL AND dt BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
GROUP BY msisdn
