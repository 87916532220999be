-- uses: numbered_parses
SELECT row_id, document_id, source_file_path, parsed_at, place, e.page, e.type, e.text,
    CASE WHEN e.type = 'text' AND contains(e.text, ':')
        THEN lower(trim(split_part(e.text, ':', 1), ' ')) END AS label,
    trim(substr(e.text, instr(e.text, ':') + 1), ' ') AS raw_value
FROM (
    SELECT *, unnest(parsed_document.elements) AS e,
        generate_subscripts(parsed_document.elements, 1) AS place
    FROM numbered_parses
)
