WITH variables AS (
    SELECT unnest(range(8)) AS place,
        unnest(['arpu', 'volte_drop_ratio', 'call_drop_ratio_2g', 'data_traffic', 'dl_throughput_4g',
            'dl_throughput_5g', 'technical', 'churned']) AS name
),
readings AS (
    SELECT * FROM (
        SELECT msisdn, unnest(range(8)) AS place,
            unnest([arpu, volte_drop_ratio, call_drop_ratio_2g, data_gb, dl_throughput_4g, dl_throughput_5g,
                sign(technical_tickets), churned::INTEGER]) AS reading
        FROM ${subscriber_cx_profile}
    )
    WHERE reading >= 0 AND (place NOT IN (1, 2) OR reading <= 1)
),
measured AS (
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS size,
        if(count(DISTINCT a.reading) > 1 AND count(DISTINCT b.reading) > 1, corr(a.reading, b.reading), NULL)
            AS correlation
    FROM readings AS a JOIN readings AS b ON a.msisdn = b.msisdn AND a.place < b.place
    GROUP BY ALL
)
SELECT a.name AS variable_a, b.name AS variable_b, coalesce(size, 0) AS pairs, correlation
FROM variables AS a
JOIN variables AS b ON a.place < b.place
LEFT JOIN measured ON place_a = a.place AND place_b = b.place
