-- Every cell of a category column, with the values that the column accepts.
SELECT 'line_type' AS column_name, msisdn, line_type AS cell, ['PP', 'PT'] AS accepted FROM subscribers
UNION ALL
SELECT 'screen_type', msisdn, screen_type, ['Smartphone', 'Feature Phone', 'Tablet', 'IoT Device']
FROM subscribers
UNION ALL
SELECT 'p_segment', msisdn, p_segment, ['Mass', 'High Value', 'Youth', 'SOHO'] FROM subscribers
UNION ALL
SELECT 'sr_classification', msisdn, sr_classification, ['Technical', 'Billing', 'Other'] FROM complaints
