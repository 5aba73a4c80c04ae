-- Every cell of the six sources, as text.
SELECT 'subscribers' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'device_location', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM device_location) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'network_voice', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM network_voice) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'network_data', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM network_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'complaints', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM complaints) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'churn_label', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM churn_label) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
