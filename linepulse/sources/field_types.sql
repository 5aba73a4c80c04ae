-- Every distinct non-empty field and the types that it fits.
SELECT field,
    regexp_full_match(field, '-?[0-9]{1,18}') AS is_bigint,
    regexp_full_match(field, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
        AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_double,
    regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND coalesce(try_cast(field AS DATE) >= DATE '0001-01-01', false) AS is_date
FROM (SELECT DISTINCT unnest(fields) AS field FROM ${split_lines})
WHERE field <> ''
