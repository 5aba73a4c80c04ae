WITH records AS ${valid_subscriber_records}, steps AS ${snapshot_steps}
SELECT from_dt, to_dt,
    CASE WHEN earlier.dt IS NULL THEN 'joined' WHEN later.dt IS NULL THEN 'left'
         WHEN earlier.p_segment IS DISTINCT FROM later.p_segment THEN 'moved' ELSE 'stayed' END AS movement,
    earlier.p_segment AS from_segment,
    later.p_segment AS to_segment,
    count(*) AS subs,
    sum(earlier.arpu) AS arpu_before,
    sum(later.arpu) AS arpu_after
FROM (SELECT * FROM steps JOIN records ON dt = from_dt) AS earlier
FULL JOIN (SELECT * FROM steps JOIN records ON dt = to_dt) AS later USING (from_dt, to_dt, msisdn)
GROUP BY ALL
