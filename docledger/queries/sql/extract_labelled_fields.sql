-- uses: page_elements
SELECT document_id, source_file_path, field_name, field_type, raw_value, page
FROM page_elements JOIN field_labels ON label = printed_label
WHERE field_scope = 'header' AND raw_value <> ''
QUALIFY row_number() OVER (PARTITION BY row_id, field_name ORDER BY place) = 1
