WITH cells AS MATERIALIZED (
    SELECT source_name AS table_name, column_name, cell, count(*) AS copies
    FROM (
        SELECT * FROM ${source_cells}
        UNION ALL SELECT 'check_rules', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM check_rules) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    )
    GROUP BY ALL
),
known AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name = 'check_rules' OR table_name IN (SELECT source_name FROM ${declared_columns})
),
usable AS (
    SELECT rules.*
    FROM check_rules AS rules
    JOIN known AS child USING (table_name, column_name)
    LEFT JOIN known AS parent ON parent.table_name = parent_table AND parent.column_name = parent_column
    WHERE check_type IN ('unique', 'not_null')
        OR (check_type = 'accepted_values' AND accepted_values IS NOT NULL AND child.data_type = 'VARCHAR')
        OR (check_type = 'relationships' AND child.data_type = parent.data_type)
),
counted AS (
    SELECT rule_id,
        coalesce(sum(CASE
            WHEN child.cell IS NULL THEN if(check_type = 'not_null', child.copies, 0)
            WHEN check_type = 'unique' AND child.copies > 1 THEN 1
            WHEN check_type = 'accepted_values' AND NOT list_contains(accepted_values, child.cell)
                THEN child.copies
            WHEN check_type = 'relationships' AND parent.cell IS NULL THEN child.copies
        END), 0)::BIGINT AS failures
    FROM usable
    LEFT JOIN cells AS child USING (table_name, column_name)
    LEFT JOIN cells AS parent
        ON parent.table_name = parent_table AND parent.column_name = parent_column AND parent.cell = child.cell
    GROUP BY rule_id
)
SELECT rule_id, check_name,
    CASE WHEN failures = 0 THEN 'passed' WHEN failures > 0 THEN 'failed' ELSE 'error' END AS status, failures
FROM check_rules LEFT JOIN counted USING (rule_id)
