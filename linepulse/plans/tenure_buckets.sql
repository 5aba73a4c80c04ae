-- The days of tenure that each bucket covers; the last also takes unknown tenure.
SELECT * FROM (VALUES
    (-1e9, 30, 'Less than 1 Month'),
    (31, 60, 'Less than 2 Months'),
    (61, 90, 'Less than 3 Months'),
    (91, 180, 'Less than 6 Months'),
    (181, 1e9, 'Greater than 6 Months')
) AS buckets (fewest_days, most_days, tenure_bucket)
