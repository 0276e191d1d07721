"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

LANGUAGE_MODEL_SCORES = r"""
WITH texts AS (
    SELECT doc_id, held_out, [' '] || regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' '] AS tokens
    FROM documents, LATERAL (
        SELECT xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295
        )) % 7 = 2 AS held_out
    )
), events AS (
    SELECT doc_id, held_out, unnest([''] || tokens[:-3]) AS first, unnest(tokens[:-2]) AS second,
        unnest(tokens[2:]) AS third
    FROM texts
), counted AS (
    SELECT doc_id, held_out, first,
        count_if(NOT held_out) OVER () AS total,
        count_if(NOT held_out) OVER (PARTITION BY third) AS unigram,
        count_if(NOT held_out) OVER (PARTITION BY second) AS after_one,
        count_if(NOT held_out) OVER (PARTITION BY second, third) AS bigram,
        count_if(NOT held_out) OVER (PARTITION BY first, second) AS after_two,
        count_if(NOT held_out) OVER (PARTITION BY first, second, third) AS trigram,
        (SELECT count(DISTINCT third) FROM events WHERE NOT held_out) AS words
    FROM events
), chances AS (
    SELECT *, (unigram + 1) / (total + words + 1) AS p1,
        (bigram + 1000 * p1) / (after_one + 1000) AS p2,
        if(first = '', p2, (trigram + 1000 * p2) / (after_two + 1000)) AS p3
    FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, count_if(unigram > 0)::BIGINT AS n_known,
    total::BIGINT AS train_tokens, sum(log10(p1)) AS base_score, sum(log10(p3)) AS score,
    pow(10, -avg(log10(p3))) AS perplexity
FROM chances GROUP BY ALL
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS found FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = found
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(found) AS component_id, vec_id = min(found) AS kept
FROM reached GROUP BY vec_id
"""
