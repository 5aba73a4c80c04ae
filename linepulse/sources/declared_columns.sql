-- Each source's columns, as its table has them.
SELECT table_name AS source_name, column_name, ordinal_position AS position, lower(data_type) AS data_type
FROM information_schema.columns
WHERE table_name IN
    ('subscribers', 'device_location', 'network_voice', 'network_data', 'complaints', 'churn_label')
