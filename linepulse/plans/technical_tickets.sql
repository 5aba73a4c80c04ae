SELECT msisdn, dt
FROM complaints
WHERE sr_classification = 'Technical' AND msisdn IS NOT NULL AND dt IS NOT NULL
