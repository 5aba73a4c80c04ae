SELECT msisdn, 'Technical' AS sr_classification
FROM complaints
WHERE msisdn IS NOT NULL
GROUP BY msisdn
HAVING bool_or(complaints.sr_classification = 'Technical')
