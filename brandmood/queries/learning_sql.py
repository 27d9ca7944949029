"""DuckDB SQL equivalent of the topic weights query in ``brandmood.queries.learning``."""

from brandmood.queries.words_sql import CORPUS

REPRODUCIBLE_TOPICS = f"""
    WITH RECURSIVE {CORPUS}, shares AS (
        SELECT 0 AS pass, brand, sentiment, vocab_size, doc, term, c, topic,
               IF(topic = term_idx % 3, 0.5, 0.25)::DOUBLE AS r
        FROM (SELECT *, unnest([0, 1, 2]) AS topic FROM doc_terms JOIN vocab_sizes USING (brand, sentiment))
        UNION ALL
        SELECT pass + 1, brand, sentiment, vocab_size, doc, term, c, topic, raw / sum(raw) OVER (PARTITION BY doc, term)
        FROM (
            SELECT *, (sum(c * r) OVER (PARTITION BY brand, sentiment, term, topic) + 0.1)
                      * (sum(c * r) OVER (PARTITION BY doc, topic) + 0.5)
                      / (sum(c * r) OVER (PARTITION BY brand, sentiment, topic) + 0.1 * vocab_size) AS raw
            FROM shares WHERE pass < 35
        )
    )
    SELECT brand, sentiment, topic, term,
           (sum(c * r) + 0.1)
               / (sum(sum(c * r)) OVER (PARTITION BY brand, sentiment, topic) + 0.1 * vocab_size) AS weight
    FROM shares WHERE pass = 35 GROUP BY brand, sentiment, topic, term, vocab_size
"""
