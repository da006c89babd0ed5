"""Brute-force DuckDB reference queries for the corpus jobs with their default settings."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
        lead(word, 4) OVER w
    ) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATED_RUNS = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT a.doc_id, a.line_no AS first_line, max(b.line_no) AS last_line,
           list(b.content ORDER BY b.place) AS contents
    FROM filled a, range(1, 4) lengths (n), filled b
    WHERE b.doc_id = a.doc_id AND b.place BETWEEN a.place AND a.place + n - 1
    GROUP BY a.doc_id, a.line_no, n
    HAVING count(*) = n AND (n = 3 OR sum(b.n_words) >= 50)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS gone
    FROM (
        FROM runs QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
    )
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rest AS text, length(rest) AS n_chars,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

URL_VERDICTS = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_ASSIGNMENT_CTE = """
assigned_{at} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((v.x - c.x) * (v.x - c.x))::BIGINT AS distance
    FROM cells v JOIN centroids_{at} c USING (dimension)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),"""

_CENTROID_UPDATE_CTE = """
centroids_{following} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce((total - (total % n + n) % n) // n, x)::BIGINT AS x
    FROM centroids_{at} LEFT JOIN (
        SELECT cluster, dimension, sum(x) AS total, count(*) AS n
        FROM assigned_{at} JOIN cells USING (vec_id)
        GROUP BY cluster, dimension
    ) USING (cluster, dimension)
),"""

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
cells AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(vector, 1) AS dimension,
           floor(64 * unnest(vector))::BIGINT AS x
    FROM usable
),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('1:' || vec_id))::INT - 1 AS cluster
    FROM usable QUALIFY cluster < 16
),
centroids_0 AS (SELECT cluster, dimension, x FROM seeds JOIN cells USING (vec_id)),
{"".join((_ASSIGNMENT_CTE + _CENTROID_UPDATE_CTE).format(at=i, following=i + 1) for i in range(3))}
{_ASSIGNMENT_CTE.format(at=3)}
digests AS (
    SELECT cluster, sha256(string_agg(x::VARCHAR, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN digests USING (cluster)
"""
