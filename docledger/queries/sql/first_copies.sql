-- uses: judged_headers
SELECT * FROM judged_headers
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY ingested_at, source_file_path) = 1
