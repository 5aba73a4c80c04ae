WITH numbers AS (SELECT list(source_name) AS seen FROM ${source_keys} WHERE msisdn IS NOT NULL GROUP BY msisdn),
patterns AS (
    SELECT 'subscribers' IN seen AS in_subscribers,
        'device_location' IN seen AS in_device_location,
        'network_voice' IN seen AS in_network_voice,
        'network_data' IN seen AS in_network_data,
        'complaints' IN seen AS in_complaints,
        'churn_label' IN seen AS in_churn_label,
        count(*) AS msisdns
    FROM numbers GROUP BY ALL
)
SELECT *, msisdns / (SELECT count(*) FROM numbers) AS share FROM patterns
