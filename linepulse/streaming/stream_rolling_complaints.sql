SELECT dt + age::INTEGER AS end_dt,
    if(sr_classification IN ('Technical', 'Billing', 'Other'), sr_classification, 'Unclassified')
        AS complaint_class,
    count(*) AS tickets,
    count(*) FILTER (age = 0) AS tickets_on_end_day
FROM (SELECT *, unnest(range(31)) AS age FROM complaints WHERE dt IS NOT NULL)
GROUP BY ALL
