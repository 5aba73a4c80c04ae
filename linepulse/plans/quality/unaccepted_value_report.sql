SELECT column_name, cell AS bad_value, count(*) AS row_count, count(DISTINCT msisdn) AS msisdns,
    any_value([
        spelling FOR spelling IN accepted
        IF lower(spelling) = lower(trimmed) AND strlen(spelling) = strlen(trimmed)
    ][1]) AS suggested_value
FROM (SELECT *, trim(cell, ' ' || chr(160)) AS trimmed FROM ${category_cells})
WHERE NOT list_contains(accepted, cell)
GROUP BY column_name, cell
