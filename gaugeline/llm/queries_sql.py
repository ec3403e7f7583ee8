"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"""
    words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )"""

DOCUMENT_NEAR_DUPLICATES = f"""
    WITH RECURSIVE {_WORDS},
    shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
        ) AS shingle
        FROM words WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
           doc_id = min(reached) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

# All document_perplexity columns except those that depend on the Gibbs-sampled model.
UNIGRAM_BASELINE = f"""
    WITH {_WORDS},
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token
        FROM words JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 1)
                     / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
