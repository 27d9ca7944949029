"""DuckDB SQL equivalents of the queries in ``brandmood.queries.words``."""

TOKENS = r"""
    list_filter(
        regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\v\f\r;,#]'),
        lambda piece: regexp_full_match(piece, '\p{L}{4,}')
    )
"""
SENTIMENT = "CASE result WHEN 'pos' THEN 'POSITIVE' WHEN 'neu' THEN 'NEUTRAL' ELSE 'NEGATIVE' END"

# Common table expressions for the corpus: documents, their tokens, ranked term counts and the vocabulary.
CORPUS = f"""
    documents AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, post_id, brand, {SENTIMENT} AS sentiment, created_date, text,
               {TOKENS} AS tokens
        FROM posts QUALIFY count(*) OVER (PARTITION BY brand) >= 62
    ), doc_tokens AS (
        SELECT doc, brand, sentiment, unnest(tokens) AS term FROM documents
    ), ranked AS (
        SELECT brand, sentiment, term, count(*) AS occurrences, count(DISTINCT doc) AS num_posts,
               row_number() OVER (PARTITION BY brand, sentiment ORDER BY count(*) DESC, term) AS term_rank,
               least(50, count(*) OVER (PARTITION BY brand, sentiment) // 3) AS n
        FROM doc_tokens GROUP BY brand, sentiment, term
    ), cut AS (
        SELECT *, max(IF(term_rank = n, occurrences, NULL)) OVER (PARTITION BY brand, sentiment) AS threshold
        FROM ranked
    ), vocabulary AS (
        SELECT brand, sentiment, term,
               (row_number() OVER (PARTITION BY brand, sentiment ORDER BY term_rank) - 1)::INTEGER AS term_idx,
               occurrences
        FROM cut WHERE n = 0 OR occurrences < threshold
    ), doc_terms AS (
        SELECT brand, sentiment, doc, term, term_idx, count(*)::INTEGER AS c
        FROM doc_tokens JOIN vocabulary USING (brand, sentiment, term) GROUP BY ALL
    ), vocab_sizes AS (
        SELECT brand, sentiment, count(*) AS vocab_size, sum(occurrences)::BIGINT AS kept_tokens
        FROM vocabulary GROUP BY ALL
    )
"""

TOPIC_GROUPS = f"""
    SELECT brand, {SENTIMENT} AS sentiment, count(*) AS num_docs, brand_posts, brand_posts >= 62 AS eligible
    FROM (SELECT *, count(*) OVER (PARTITION BY brand) AS brand_posts FROM posts) GROUP BY ALL
"""

POST_TOKENS = f"SELECT post_id, brand, {TOKENS} AS tokens FROM posts"

TERM_COUNTS = f"WITH {CORPUS} SELECT * EXCLUDE (n) FROM ranked"

STOP_WORDS = f"""
    WITH {CORPUS} SELECT brand, sentiment, term, occurrences, threshold FROM cut WHERE occurrences >= threshold
"""

GROUP_VOCABULARY = f"WITH {CORPUS} SELECT * FROM vocabulary"

POST_TERM_VECTORS = f"""
    WITH {CORPUS}, vectors AS (
        SELECT doc, list(term_idx ORDER BY term_idx) AS indices, list(c ORDER BY term_idx) AS counts
        FROM doc_terms GROUP BY doc
    )
    SELECT post_id, brand, sentiment, coalesce(vocab_size, 0) AS vocab_size, coalesce(indices, []) AS indices,
           coalesce(counts, []) AS counts
    FROM documents LEFT JOIN vectors USING (doc) LEFT JOIN vocab_sizes USING (brand, sentiment)
"""

CORPUS_SUMMARY = f"""
    WITH {CORPUS}, per_group AS (
        SELECT brand, sentiment, count(*) AS num_docs, sum(len(tokens))::BIGINT AS num_tokens,
               len(list_distinct(flatten(list(tokens)))) AS distinct_terms,
               count(*) FILTER (doc NOT IN (SELECT doc FROM doc_terms)) AS empty_docs
        FROM documents GROUP BY brand, sentiment
    )
    SELECT brand, sentiment, num_docs, num_tokens, distinct_terms, coalesce(vocab_size, 0) AS vocab_size,
           coalesce(kept_tokens, 0) AS kept_tokens, empty_docs, IF(vocab_size > 0, 3, 0) AS num_topics
    FROM per_group LEFT JOIN vocab_sizes USING (brand, sentiment)
"""

STAGED_CORPUS_DOCUMENTS = f"""
    WITH {CORPUS}
    SELECT brand, sentiment, created_date, sum(length(text) + 1)::BIGINT AS num_chars,
           sum(len(tokens))::BIGINT AS num_tokens, len(list_distinct(flatten(list(tokens)))) AS num_terms
    FROM documents WHERE text IS NOT NULL GROUP BY ALL
"""

COMPLAINT_TERMS = f"""
    WITH held AS (
        SELECT brand, result, unnest(list_distinct({TOKENS})) AS term,
               count(*) FILTER (result = 'neg') OVER (PARTITION BY brand) AS n,
               count(*) FILTER (result <> 'neg') OVER (PARTITION BY brand) AS m
        FROM posts WHERE result IN ('neg', 'neu', 'pos')
    ), counts AS (
        SELECT brand, term, n, m, count(*) FILTER (result = 'neg') AS neg_count,
               count(*) FILTER (result <> 'neg') AS other_count
        FROM held GROUP BY ALL HAVING neg_count > 0
    )
    SELECT brand,
           (row_number() OVER (
               PARTITION BY brand ORDER BY (neg_count + 1) / (other_count + 1) DESC, neg_count DESC, term
           ))::INTEGER AS term_rank,
           term, neg_count, other_count, ((neg_count + 1) / (n + 2)) / ((other_count + 1) / (m + 2)) AS lift
    FROM counts QUALIFY term_rank <= 20
"""
