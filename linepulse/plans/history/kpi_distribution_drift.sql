WITH readings AS (
    SELECT dt, measure, reading FROM ${valid_subscriber_records}
    UNPIVOT (reading FOR measure IN (arpu, voice_traffic, volte_success_ratio, volte_drop_ratio))
),
comparisons AS (
    SELECT *, unnest(['arpu', 'voice_traffic', 'volte_success_ratio', 'volte_drop_ratio']) AS measure
    FROM ${snapshot_steps}
),
counted AS (
    SELECT to_dt, comparisons.measure, from_dt,
        count(*) FILTER (dt = from_dt) OVER pair AS previous_values,
        count(*) FILTER (dt = to_dt) OVER pair AS current_values,
        count(*) FILTER (dt = from_dt) OVER (pair ORDER BY reading) AS previous_up_to,
        count(*) FILTER (dt = to_dt) OVER (pair ORDER BY reading) AS current_up_to
    FROM comparisons
    LEFT JOIN readings ON readings.measure = comparisons.measure AND dt BETWEEN from_dt AND to_dt
    WINDOW pair AS (PARTITION BY to_dt, comparisons.measure)
)
SELECT to_dt AS dt, measure, from_dt AS previous_dt, previous_values, current_values,
    max(abs(previous_up_to / nullif(previous_values, 0) - current_up_to / nullif(current_values, 0)))
        AS distance
FROM counted
GROUP BY ALL
