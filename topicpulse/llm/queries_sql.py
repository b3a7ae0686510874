"""DuckDB reference SQL for the exact reports in `queries`, using raw strings and all pairs."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_WORD_POSITIONS_CTE = """
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
)"""


def _build_ngrams_sql(width: int) -> str:
    """Build a query for the n-gram (`run`) of up to `width` words starting at each position."""
    return f"""
    SELECT doc_id, place, n, array_to_string(list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ), ' ') AS run
    FROM places"""


REPEATED_PASSAGES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents
),
{_WORD_POSITIONS_CTE},
lost AS (
    SELECT doc_id, place FROM ({_build_ngrams_sql(50)}) WHERE place + 49 <= n
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
),
removed AS (SELECT DISTINCT doc_id, place + step AS place FROM lost, range(50) steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
),
{_WORD_POSITIONS_CTE},
shingles AS (SELECT DISTINCT doc_id, run FROM ({_build_ngrams_sql(5)}) WHERE place + 4 <= n OR place = 1),
sizes AS (
    SELECT doc_id, count(run) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (run) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM split
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
{_WORD_POSITIONS_CTE},
windows AS (
    SELECT item_id, words[start:start + 9] AS wanted
    FROM (
        SELECT item_id, words, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
        FROM (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
    )
),
stretches AS (
    SELECT doc_id, place, string_split(run, ' ')[1:width] AS wanted
    FROM ({_build_ngrams_sql(10)}), (SELECT DISTINCT len(wanted) AS width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(len(wanted))) AS hit
        FROM stretches JOIN windows USING (wanted)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
