"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, number, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS filled
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS _(line, number)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER in_order AS last,
           [line, lead(line, 1) OVER in_order, lead(line, 2) OVER in_order] AS content
    FROM lines WHERE filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last IS NOT NULL
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), gone AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS removed
    FROM later
)
SELECT doc_id, count(*) FILTER (filled) AS n_lines,
       count(*) FILTER (filled AND removed) AS n_removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL),
                any_value(left(line, 0))) AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id)
LEFT JOIN gone USING (doc_id, number)
GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), gone AS (
    SELECT DISTINCT doc_id, unnest(range(number, number + 35)) AS number, true AS removed
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (removed IS NULL), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id)
LEFT JOIN gone USING (doc_id, number)
GROUP BY doc_id"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, {_LOWERED} AS text FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
