WITH RECURSIVE word_lists AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), ngrams AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS ngram
    FROM word_lists WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM ngrams GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM ngrams AS a JOIN ngrams AS b ON a.ngram = b.ngram AND a.doc_id != b.doc_id
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT pair.doc_id, other_id
    FROM intersections AS pair
    JOIN sizes AS a ON a.doc_id = pair.doc_id
    JOIN sizes AS b ON b.doc_id = other_id
    WHERE 5 * shared >= 4 * (a.size + b.size - shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, linked.other_id
    FROM reached JOIN linked ON linked.doc_id = reached.other_id
)
SELECT doc_id, min(other_id) AS class_id,
    (SELECT count(*) FROM linked WHERE linked.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
