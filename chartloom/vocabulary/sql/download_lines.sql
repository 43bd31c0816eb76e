-- The lines of vocabulary files, split and triaged. `kinds` has one letter per column: integer, date or text.
WITH layouts(table_name, kinds, key_width) AS (
    VALUES
        ('concept', 'ittttttddt', 1), ('concept_relationship', 'iitddt', 3), ('concept_ancestor', 'iiii', 2),
        ('vocabulary', 'tttti', 1), ('domain', 'tti', 1), ('concept_class', 'tti', 1),
        ('relationship', 'ttttti', 1), ('concept_synonym', 'iti', 2)
), triaged AS (
    SELECT
        download_id,
        table_name,
        key_width,
        [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS fields,
        CASE WHEN line_no > 1 AND line_text <> '' THEN len(fields) = length(kinds) AND list_bool_and([
            fields[n] IS NULL OR CASE kinds[n]
                WHEN 'i' THEN regexp_full_match(fields[n], '[+-]?\d+')
                WHEN 'd' THEN length(fields[n]) = 8 AND try_strptime(fields[n], '%Y%m%d') IS NOT NULL
                ELSE true
            END
            FOR n IN generate_series(1, length(kinds))
        ]) END AS is_sound
    FROM vocab_lines JOIN layouts ON lower(file_name) = table_name || '.csv' AND file_name LIKE '%.csv'
)
SELECT
    *,
    bool_or(table_name = 'concept') OVER download
        AND bool_or(table_name = 'concept_relationship') OVER download
        AND bool_and(is_sound IS NOT false) OVER download AS accepted
FROM triaged
WINDOW download AS (PARTITION BY download_id)
