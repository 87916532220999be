-- uses: table_rows, printed_numbers
WITH named AS (
    SELECT r.*, [names[list_position(labels, lower(cell))] FOR cell IN cells] AS fields
    FROM table_rows r, (
        SELECT list(printed_label ORDER BY printed_label) AS labels,
            list(field_name ORDER BY printed_label) AS names
        FROM field_labels WHERE field_scope = 'line'
    )
), headed AS (
    SELECT *, list_count(fields) = len(cells) AS is_heading,
        last_value(CASE WHEN is_heading THEN fields END IGNORE NULLS)
            OVER (PARTITION BY row_id ORDER BY place) AS heading
    FROM named
)
SELECT document_id, source_file_path,
    row_number() OVER (PARTITION BY row_id ORDER BY place) AS line_position, page,
    TRY_CAST(regexp_extract(cells[list_position(heading, 'line_number')], '^\d{1,9}$') AS INTEGER)
        AS line_number,
    nullif(cells[list_position(heading, 'description')], '') AS description,
    q.number AS quantity, p.number AS unit_price, a.number AS amount
FROM headed
LEFT JOIN printed_numbers q ON q.printed = cells[list_position(heading, 'quantity')]
LEFT JOIN printed_numbers p ON p.printed = cells[list_position(heading, 'unit_price')]
LEFT JOIN printed_numbers a ON a.printed = cells[list_position(heading, 'amount')]
WHERE NOT is_heading AND len(cells) = len(heading)
