"""Simple DuckDB reference queries for the corpus jobs with exact results, meant for small tables."""

from creditloom.llm.prefix_crc import POLYNOMIAL
from creditloom.llm.texts import WORD_PATTERN

# Connected components. Requires `nodes(id)` and `links(a, b)` with every edge in both directions.
_COMPONENTS_CTE = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION SELECT id, b FROM reached JOIN links ON other = a),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

COSINE_COMPONENTS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM nodes WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
            AND len(list_filter(v, lambda x: x != 0)) > 0),
    links AS MATERIALIZED (
        SELECT p.id AS a, q.id AS b FROM usable p JOIN usable q ON p.id != q.id
        WHERE IF(len(p.v) = len(q.v), list_cosine_similarity(p.v, q.v), 0) >= 0.95),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
        id = component_id AS kept
    FROM components"""

BIGRAM_COMPONENTS_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
        FROM documents),
    nodes AS MATERIALIZED (
        SELECT id, IF(len(words) < 2, words, list_distinct(list_transform(
            list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingles
        FROM worded),
    held AS MATERIALIZED (SELECT id, len(shingles) AS n, unnest(shingles) AS shingle FROM nodes),
    links AS MATERIALIZED (
        SELECT p.id AS a, q.id AS b FROM held p JOIN held q USING (shingle)
        GROUP BY p.id, q.id, p.n, q.n HAVING 100 * count(*) >= 80 * (p.n + q.n - count(*))),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM components JOIN nodes USING (id)"""

SUBSTRING_DEDUP_SQL = """
    WITH texts AS MATERIALIZED (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(octet_length(data))) AS place,
            unnest(list_transform(range(octet_length(data)), lambda p: data[p + 1:p + 50])) AS part
        FROM texts),
    judged AS (
        SELECT *, octet_length(part) = 50 AND min(doc_id) OVER (PARTITION BY part) < doc_id AS seen
        FROM windows),
    covered AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM judged),
    runs AS (
        SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
        FROM covered)
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
        count(*) FILTER (opens) AS n_spans,
        sha256(unhex(coalesce(string_agg(hex(part[1:1]), '' ORDER BY place) FILTER (NOT gone), '')))
            AS kept_sha256
    FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

TOP_K_INNER_PRODUCTS_SQL = """
    WITH grid AS MATERIALIZED (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum(list_transform(
            list_zip(q.v, c.v), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
        FROM grid q JOIN grid c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
        AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5"""

# DuckDB has no CRC-32 function, so compute it over `bytes` bit by bit, least significant bit first.
_CRC32_SQL = f"""xor(4294967295, list_reduce(
    list_transform(range(8 * octet_length(bytes)),
        lambda i: get_bit(bytes::BIT, xor(i, 7)::INT)::BIGINT),
    lambda register, next: xor(register >> 1, (xor(register, next) & 1) * {POLYNOMIAL}),
    4294967295))"""

IMPORTANCE_RESAMPLING_SQL = rf"""
    WITH words AS MATERIALIZED (
        SELECT doc_id, is_target, encode(unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))) AS bytes
        FROM (SELECT doc_id, false AS is_target, text FROM documents
            UNION ALL SELECT NULL, true, text FROM benchmark)),
    hashed AS MATERIALIZED (
        SELECT bytes, {_CRC32_SQL} % 10000 AS bucket FROM (SELECT DISTINCT bytes FROM words)),
    counts AS (
        SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
        FROM words JOIN hashed USING (bytes) GROUP BY bucket),
    gains AS (
        SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
            / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
        FROM counts),
    weighed AS (
        SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
            ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h
        FROM documents LEFT JOIN (words JOIN hashed USING (bytes) JOIN gains USING (bucket))
            USING (doc_id)
        GROUP BY doc_id),
    scored AS (
        SELECT * EXCLUDE (h), n_features >= 20 AS eligible,
            weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
        FROM weighed),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place,
            count(*) FILTER (eligible) OVER () // 10 AS drawn
        FROM scored)
    SELECT doc_id, n_features, weight, score, IF(place <= drawn, place, NULL) AS rank,
        n_features AS n_words
    FROM ranked"""
