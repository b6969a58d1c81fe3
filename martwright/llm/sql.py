"""Brute-force reference implementations of four corpus queries in DuckDB SQL."""

from martwright.llm import recipe
from martwright.llm.frames import WORD_PATTERN

_FINITE_VECTORS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""


def _dot(left: str, right: str) -> str:
    """Return SQL for the inner product of two lists, treating the shorter as zero-padded."""
    return f"coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip({left}, {right})]), 0)"


EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE
    points AS (
        SELECT *, sqrt({_dot("vector", "vector")}) AS norm FROM ({_FINITE_VECTORS}) WHERE norm > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other
        FROM points a JOIN points b ON a.label = b.label AND a.vec_id != b.vec_id
        WHERE {_dot("a.vector", "b.vector")} / (a.norm * b.norm) >= {recipe.DUPLICATE_COSINE_THRESHOLD}
    ),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached
    GROUP BY vec_id
"""

URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
    located AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule,
           coalesce(r.verdict, 'allow') AS verdict
    FROM located p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TOP_INNER_PRODUCTS_SQL = f"""
    WITH points AS (
        SELECT vec_id, [floor({recipe.QUANTIZATION_SCALE} * x)::BIGINT FOR x IN vector] AS steps
        FROM ({_FINITE_VECTORS})
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, {_dot("q.steps", "c.steps")}::BIGINT AS score
        FROM points q JOIN points c ON q.vec_id != c.vec_id
        WHERE q.vec_id % {recipe.QUERY_ID_STEP} = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= {recipe.NUM_NEIGHBOURS}
"""

SUBSTRING_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS parts FROM documents),
    words AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split
    ),
    passages AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {recipe.WINDOW_WORDS - 1} FOLLOWING
        ) AS passage
        FROM words
    ),
    judged AS (
        SELECT doc_id, place, word, len(passage) = {recipe.WINDOW_WORDS}
               AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
        FROM passages
    ),
    covered AS (
        SELECT doc_id, place, word, bool_or(repeated) OVER (
            PARTITION BY doc_id ORDER BY place ROWS {recipe.WINDOW_WORDS - 1} PRECEDING
        ) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""
