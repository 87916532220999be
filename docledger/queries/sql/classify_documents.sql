-- uses: page_elements
WITH titles AS (
    SELECT row_id, arg_min(meaning, place) AS meaning, arg_min(text, place) AS title
    FROM page_elements JOIN value_aliases ON lower(trim(text, ' ')) = printed_value
    WHERE type = 'text' AND field_name = 'document_type'
    GROUP BY row_id
)
SELECT document_id, source_file_path,
    CASE WHEN len(parsed_document.elements) > 0 THEN coalesce(meaning, 'other') END
        AS document_type,
    title
FROM numbered_parses LEFT JOIN titles USING (row_id)
