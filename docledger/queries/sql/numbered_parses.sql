SELECT *, row_number() OVER () AS row_id FROM parsed_documents
