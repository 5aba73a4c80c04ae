WITH daily AS (
    SELECT site_id, dt, count(DISTINCT msisdn) AS complainants
    FROM ${technical_tickets} JOIN ${line_sites} USING (msisdn)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *,
        (SELECT coalesce(sum(complainants), 0)::BIGINT FROM daily AS earlier
         WHERE earlier.site_id = daily.site_id AND daily.dt - earlier.dt BETWEEN 1 AND 28) AS baseline_total
    FROM daily
    WHERE dt >= (SELECT min(dt) + 28 FROM daily)
)
SELECT *, 28 * complainants / nullif(baseline_total, 0) AS spike_ratio
FROM judged
WHERE complainants >= 3 AND 28 * complainants > 3 * baseline_total
