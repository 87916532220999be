-- uses: typed_headers
SELECT document_id, source_file_path, masked AS payment_method, masked <> stated AS was_masked
FROM (
    SELECT document_id, source_file_path, payment_method AS stated, array_to_string([
        CASE WHEN regexp_matches(part, '(\d\D?){13}') THEN
            regexp_replace(regexp_replace(part, '(\D?\d){4}$', ''), '\d', '*', 'g')
            || regexp_extract(part, '(\D?\d){4}$')
        ELSE part END
        FOR part IN regexp_extract_all(payment_method, '\d(?:[ -]?\d)*|\D+|^$')
    ], '') AS masked
    FROM typed_headers WHERE payment_method IS NOT NULL
)
