-- Each stored answer's response. Numbers are put in quotes first, which keeps their exact digits.
SELECT *,
    row_number() OVER () AS row_id,
    json_extract(
        CASE WHEN json_valid(extracted_document) THEN regexp_replace(
            extracted_document, '"value": ?(-?[0-9][0-9.eE+-]*)', '"value":"\1"', 'g') END,
        '$.response') AS response
FROM extracted_documents
