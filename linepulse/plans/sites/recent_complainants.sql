SELECT DISTINCT msisdn, true AS complained
FROM ${technical_tickets}
WHERE dt BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
