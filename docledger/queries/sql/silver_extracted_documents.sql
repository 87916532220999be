-- uses: rule_extractions, extract_line_items
SELECT r.* REPLACE (array_to_string([
        CASE WHEN regexp_matches(part, '(\d\D?){13}') THEN
            regexp_replace(regexp_replace(part, '(\D?\d){4}$', ''), '\d', '*', 'g')
            || regexp_extract(part, '(\D?\d){4}$')
        ELSE part END
        FOR part IN regexp_extract_all(payment_method, '\d(?:[ -]?\d)*|\D+|^$')
    ], '') AS payment_method),
    coalesce(line_count, 0) AS line_count
FROM rule_extractions r
LEFT JOIN (
    SELECT source_file_path, max(line_position) AS line_count FROM extract_line_items GROUP BY ALL
) USING (source_file_path)
