"""Brute-force DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), kinds AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < last_id AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
FROM kinds
"""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS place FROM texts WHERE len(words) > 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

LEXICAL_SEARCH = r"""
WITH terms AS MATERIALIZED (
    SELECT side, id, term, count(*) AS repeats
    FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT 'document' AS side, doc_id AS id, text FROM documents
            UNION ALL
            SELECT 'item', item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), postings AS MATERIALIZED (
    SELECT id AS doc_id, term, repeats AS tf,
           count(*) OVER (PARTITION BY term) AS df, sum(repeats) OVER (PARTITION BY id) AS size
    FROM terms WHERE side = 'document'
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS total_size FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        repeats * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * size * n_documents // total_size)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE side = 'item'
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

_ASSIGNED = """assigned_{no} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((point.value - centroid.value) * (point.value - centroid.value))::BIGINT AS distance
    FROM points point JOIN centroids_{no} centroid USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_MOVED = """centroids_{next_no} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % size + size) % size) // size, value)::BIGINT AS value
    FROM centroids_{no} LEFT JOIN (
        SELECT cluster, place, sum(value) AS total, count(*) AS size
        FROM assigned_{no} JOIN points USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, place)
)"""

CENTROID_CLUSTERING = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INTEGER - 1 AS draw
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), points AS MATERIALIZED (
    SELECT vec_id, draw, unnest(range(64)) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM usable
), centroids_0 AS MATERIALIZED (
    SELECT draw AS cluster, place, value FROM points WHERE draw < 8
), {", ".join(f"{_ASSIGNED}, {_MOVED}".format(no=no, next_no=no + 1) for no in range(10))}, {_ASSIGNED.format(no=10)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN (
    SELECT cluster, sha256(string_agg(value, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_10 GROUP BY cluster
) USING (cluster)
"""
