-- uses: header_texts
SELECT kind AS document_type, field_name, count(*) AS row_count,
    count(*) FILTER (field_value <> '') AS filled_count,
    count(*) FILTER (field_value = '') AS blank_count, filled_count / row_count AS fill_rate
FROM header_texts WHERE field_name <> 'document_type' GROUP BY kind, field_name
