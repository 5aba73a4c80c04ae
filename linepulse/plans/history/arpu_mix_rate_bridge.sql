WITH segments AS (
    SELECT dt, p_segment, count(*) / sum(count(*)) OVER snapshot AS share, avg(arpu) AS arpu,
        sum(sum(arpu)) OVER snapshot / sum(count(*)) OVER snapshot AS overall
    FROM ${valid_subscriber_records} r WHERE r.arpu >= 0 GROUP BY dt, p_segment WINDOW snapshot AS (PARTITION BY dt)
), compared AS (
    SELECT DISTINCT from_dt, to_dt, p_segment
    FROM ${snapshot_steps} JOIN segments ON dt IN (from_dt, to_dt)
    WHERE from_dt IN (SELECT dt FROM segments) AND to_dt IN (SELECT dt FROM segments)
)
SELECT from_dt, to_dt, c.p_segment, coalesce(b.share, 0) AS share_before, coalesce(a.share, 0) AS share_after,
    b.arpu AS arpu_before, a.arpu AS arpu_after,
    (share_after - share_before)
        * (list_avg([b.arpu, a.arpu]) - (SELECT max(overall) FROM segments WHERE dt = from_dt)) AS mix_effect,
    coalesce(a.arpu - b.arpu, 0) * (share_before + share_after) / 2 AS rate_effect
FROM compared c
LEFT JOIN segments b ON b.dt = from_dt AND b.p_segment IS NOT DISTINCT FROM c.p_segment
LEFT JOIN segments a ON a.dt = to_dt AND a.p_segment IS NOT DISTINCT FROM c.p_segment
