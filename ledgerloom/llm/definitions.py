"""Reference SQL implementations (DuckDB dialect) of selected corpus jobs."""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

# Covers only the exact phrase match columns of the license scan.
LICENSE_PHRASES_SQL = r"""
WITH
    phrases(phrase, label) AS (VALUES
        (['cc', 'by'], 'cc-by'),
        (['general', 'public', 'license'], 'gpl'),
        (['all', 'rights', 'reserved'], 'reserved')
    ),
    split AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM documents
    ),
    hits AS (
        SELECT number, label, unnest(
            list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)
        ) AS word
        FROM split, phrases
    )
SELECT
    any_value(doc_id) AS doc_id,
    any_value(len(words)) AS n_words,
    count(word) AS n_base,
    min(word) AS first_word,
    max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN hits USING (number)
GROUP BY number
"""

# Exact nearest neighbours, used as ground truth for measuring index recall.
NEAREST_NEIGHBOURS_SQL = """
SELECT
    query.vec_id AS query_id,
    candidate.vec_id,
    list_distance(query.embedding::DOUBLE[], candidate.embedding::DOUBLE[]) AS score
FROM embeddings AS query JOIN embeddings AS candidate ON query.vec_id != candidate.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, candidate.vec_id) <= 10
"""
