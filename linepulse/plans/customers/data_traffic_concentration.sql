WITH ranked AS (
    SELECT p_segment, data_traffic AS x,
        row_number() OVER (PARTITION BY p_segment ORDER BY data_traffic) AS i,
        count(*) OVER (PARTITION BY p_segment) AS n
    FROM ${kept_subscribers} JOIN ${kept_data} USING (msisdn)
    WHERE data_traffic >= 0
)
SELECT p_segment, n AS users,
    sum(x) / 8388608 AS total_data_gb,
    sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_1_share,
    sum(x) FILTER (i > n - ceil(n / 10)) / nullif(sum(x), 0) AS top_10_share,
    sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
FROM ranked
GROUP BY p_segment, n
