SELECT msisdn, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt)::INTEGER AS run_days,
    max(call_drop_ratio_2g) AS worst_drop_ratio
FROM (SELECT *, dt - (dense_rank() OVER (PARTITION BY msisdn ORDER BY dt))::INTEGER AS island
      FROM ${poor_reports})
GROUP BY msisdn, island
HAVING run_days >= 3
