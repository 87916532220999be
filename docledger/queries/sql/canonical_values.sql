-- uses: extract_labelled_fields, printed_numbers, printed_dates
SELECT document_id, source_file_path, f.field_name, raw_value,
    CASE WHEN field_type = 'date' THEN day END AS date_value,
    CASE WHEN field_type = 'number' THEN number END AS number_value,
    CASE WHEN field_type = 'currency' THEN coalesce(
        meaning, CASE WHEN regexp_full_match(raw_value, '[A-Za-z]{3}') THEN upper(raw_value) END
    ) END AS currency_code
FROM extract_labelled_fields f
LEFT JOIN printed_numbers n ON n.printed = raw_value
LEFT JOIN printed_dates d ON d.printed = raw_value
LEFT JOIN value_aliases a ON a.field_name = 'currency' AND printed_value = lower(raw_value)
WHERE field_type IN ('date', 'number', 'currency')
