-- uses: printed_numbers, printed_dates
WITH chosen AS (
    SELECT row_id FROM numbered_parses WHERE len(parsed_document.elements) > 0
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY source_file_path) = 1
), outcomes AS (
    SELECT label,
        unnest(['document_number', 'document_date', 'seller_name', 'total_amount']) AS field_name,
        unnest(['string', 'date', 'string', 'number']) AS field_type,
        unnest([document_number, document_date::VARCHAR, seller_name, total_amount::VARCHAR])
            AS recorded,
        unnest([raw_value, day::VARCHAR, raw_value, round(number, 2)::VARCHAR]) AS shown
    FROM page_elements
    JOIN chosen USING (row_id)
    JOIN document_reviews USING (document_id)
    LEFT JOIN printed_numbers n ON n.printed = raw_value
    LEFT JOIN printed_dates d ON d.printed = raw_value
    WHERE label <> ''
        AND label NOT IN (SELECT printed_label FROM field_labels WHERE field_scope = 'header')
)
SELECT label AS printed_label, field_name, field_type, 'header' AS field_scope,
    count(*) AS reviewed_count, count(*) FILTER (recorded = shown) / count(*) AS agreement_rate
FROM outcomes WHERE recorded IS NOT NULL
GROUP BY label, field_name, field_type
HAVING reviewed_count >= 3 AND agreement_rate >= 0.8
QUALIFY row_number() OVER (
    PARTITION BY label ORDER BY count(*) FILTER (recorded = shown) DESC, field_name) = 1
