-- uses: page_elements
-- DuckDB's levenshtein() counts bytes, so each character is first given a one-byte stand-in.
WITH known AS (
    SELECT * FROM field_labels WHERE field_scope = 'header'
), unknown AS (
    SELECT label AS found_label, count(DISTINCT document_id) AS document_count,
        min(parsed_at) AS first_seen_at
    FROM page_elements
    WHERE label <> '' AND raw_value <> '' AND label NOT IN (SELECT printed_label FROM known)
    GROUP BY label
), distances AS (
    SELECT *, found_label || printed_label AS alphabet, levenshtein(
        array_to_string([chr(instr(alphabet, c)::INTEGER) FOR c IN string_split(found_label, '')],
            ''),
        array_to_string([chr(instr(alphabet, c)::INTEGER)
            FOR c IN string_split(printed_label, '')], '')
    ) AS edits
    FROM unknown, known
)
SELECT found_label, document_count, first_seen_at,
    CASE WHEN edits <= 2 THEN printed_label END AS nearest_label,
    CASE WHEN edits <= 2 THEN field_name END AS nearest_field
FROM distances
QUALIFY row_number() OVER (PARTITION BY found_label ORDER BY edits, printed_label) = 1
