"""Reference implementations of the corpus queries in DuckDB SQL, not designed to scale."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, shingle FROM (
    SELECT *, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed)
  WHERE place < n OR n = 1
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
  JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
  WHERE 100 * common >= 80 * (x.n + y.n - common)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
  SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
  SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
  WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION SELECT vec_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
  min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
