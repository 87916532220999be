SELECT sha256(content) AS document_id, path AS source_file_path,
    string_split(path, '/')[-1] AS source_file_name,
    CASE WHEN contains(path, '.') THEN lower(string_split(path, '.')[-1]) END AS file_extension,
    octet_length(content) AS file_size_bytes, modification_time AS source_modified_at
FROM inbox_files
WHERE file_extension IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx')
    AND file_size_bytes > 0
    AND NOT contains('/' || path, '/_') AND NOT contains('/' || path, '/.')
