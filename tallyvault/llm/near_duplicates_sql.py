"""Reference DuckDB SQL for near-duplicate detection, comparing every pair of documents that share a shingle."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[place + 1 : place + 5], ' ')
                          FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id FROM members own JOIN members other USING (shingle)
    GROUP BY 1, 2, own.size, other.size HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS start_id FROM documents
    UNION SELECT other_id, start_id FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(start_id) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""
