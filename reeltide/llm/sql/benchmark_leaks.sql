-- Pairs of a document and a benchmark item of whose five-word shingles it holds 80 percent.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, row_number() OVER (ORDER BY is_item, id, text) AS number,
        regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+') AS words
    FROM texts
),
shingles AS (
    SELECT DISTINCT is_item, id, number,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0
),
items AS (SELECT *, count(*) OVER (PARTITION BY number) AS item_shingles FROM shingles WHERE is_item)
SELECT DISTINCT doc.id AS doc_id, items.id AS item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM shingles AS doc JOIN items USING (shingle)
WHERE NOT doc.is_item
GROUP BY doc.number, doc.id, items.number, items.id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
