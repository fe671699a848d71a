"""DuckDB reference queries that the tests use to validate the output of some corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_COPIES = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""

BENCHMARK_LEAKS = r"""
WITH worded AS (
    SELECT DISTINCT is_item, id, if(is_item, '', text) AS text,
           regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
         AS texts(is_item, id, text)
), numbered AS MATERIALIZED (
    SELECT is_item, id, words, row_number() OVER () AS number FROM worded WHERE len(words) > 0
), widths AS (
    SELECT list(DISTINCT least(len(words), 5)) AS used FROM numbered WHERE is_item
), shingled AS (
    SELECT is_item, id, number, list_distinct(
        [array_to_string(words[start : start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]
    ) AS shingles
    FROM (SELECT *, unnest(if(is_item, [least(len(words), 5)], (SELECT used FROM widths))) AS width FROM numbered)
), listed AS (
    SELECT is_item, id, number, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT document.id AS doc_id, item.id AS item_id, count(*) AS n_shared, item.size AS n_shingles,
       count(*) / item.size AS containment
FROM listed AS document JOIN listed AS item USING (shingle)
WHERE item.is_item AND NOT document.is_item
GROUP BY document.number, document.id, item.number, item.id, item.size
HAVING 2 * count(*) >= item.size
"""
