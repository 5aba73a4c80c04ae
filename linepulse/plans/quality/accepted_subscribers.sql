SELECT * FROM ${kept_subscribers}
WHERE (line_type IN ('PP', 'PT')
    AND screen_type IN ('Smartphone', 'Feature Phone', 'Tablet', 'IoT Device')
    AND p_segment IN ('Mass', 'High Value', 'Youth', 'SOHO')) IS NOT false
