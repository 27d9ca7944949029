"""DuckDB SQL equivalents of the queries in ``brandmood.queries.clusters``."""

from brandmood.queries.words_sql import TOKENS

STORED_TOPIC_WORDS = """
    SELECT brand, result, topic, IF(length(min(topic_words)) > 1, string_split(min(topic_words)[:-2], '|'), []) AS words
    FROM cluster_topics GROUP BY ALL
"""

CLUSTER_UNION = r"""
    SELECT post_id, brand, result,
           CASE WHEN regexp_full_match(topic, '[0-9]{1,9}(\.[0-9]+)?')
                THEN split_part(topic, '.', 1)::INTEGER END AS topic,
           user_id, retweet_count, fav_count, sentiment_score
    FROM (
        SELECT *, 'neg' AS result FROM neg_posts UNION ALL SELECT *, 'neu' FROM neu_posts
        UNION ALL SELECT *, 'pos' FROM pos_posts
    )
"""

CLUSTER_MEMBERS = f"SELECT DISTINCT brand, result, topic, post_id FROM ({CLUSTER_UNION}) WHERE topic IS NOT NULL"

CLUSTER_STATS = f"""
    SELECT brand, result, topic, count(*) AS num_posts, count(DISTINCT user_id) AS num_users,
           coalesce(sum(retweet_count), 0)::BIGINT AS retweets, coalesce(sum(fav_count), 0)::BIGINT AS favs,
           avg(sentiment_score) AS avg_score
    FROM ({CLUSTER_UNION}) WHERE topic IS NOT NULL GROUP BY ALL
"""

CLUSTER_LISTING = f"""
    WITH listed_ids AS (
        SELECT brand, result, topic, list(post_id ORDER BY post_id) AS ids FROM ({CLUSTER_MEMBERS}) GROUP BY ALL
    ), samples AS (
        SELECT brand, result, topic, IF(len(ids) > 3, [ids[1], ids[-2], ids[-1]], ids) AS sample_ids FROM listed_ids
    )
    SELECT brand, result, topic,
           (row_number() OVER (PARTITION BY brand ORDER BY result = 'neu', result, topic))::INTEGER AS cluster_id,
           (row_number() OVER (PARTITION BY brand ORDER BY result, topic))::INTEGER AS list_pos,
           num_posts, num_users, retweets, favs, avg_score, coalesce(words, []) AS words, sample_ids
    FROM ({CLUSTER_STATS}) JOIN samples USING (brand, result, topic)
    LEFT JOIN ({STORED_TOPIC_WORDS}) USING (brand, result, topic)
"""

BRAND_PROFILE = f"""
    WITH totals AS (
        SELECT brand, count(text) AS total_posts, coalesce(sum(retweet_count), 0)::BIGINT AS total_retweets,
               coalesce(sum(fav_count), 0)::BIGINT AS total_favs, avg(sentiment_score) AS avg_score,
               count(*) FILTER (result = 'neg') AS neg_count,
               coalesce(avg(sentiment_score) FILTER (result = 'neg'), 0) AS neg_avg,
               count(*) FILTER (result = 'neu') AS neu_count,
               coalesce(avg(sentiment_score) FILTER (result = 'neu'), 0) AS neu_avg,
               count(*) FILTER (result = 'pos') AS pos_count,
               coalesce(avg(sentiment_score) FILTER (result = 'pos'), 0) AS pos_avg
        FROM posts GROUP BY brand
    ), listed AS (
        SELECT brand, list(sample_ids ORDER BY list_pos) AS sample_ids,
               list(struct_pack(cluster_id, num_posts, num_users, retweets, favs, avg_score, words) ORDER BY list_pos)
                   AS clusters
        FROM ({CLUSTER_LISTING}) GROUP BY brand
    )
    SELECT totals.*, coalesce(clusters, []) AS clusters, coalesce(sample_ids, []) AS sample_ids
    FROM totals LEFT JOIN listed USING (brand)
"""

CLUSTER_TABLE_AUDIT = f"""
    WITH filed AS ({CLUSTER_UNION}), problems AS (
        SELECT post_id, 'unassigned' AS problem FROM posts ANTI JOIN filed USING (post_id)
        UNION SELECT post_id, 'orphan' FROM filed ANTI JOIN posts USING (post_id)
        UNION SELECT post_id, 'misfiled' FROM filed ANTI JOIN posts USING (post_id, brand, result)
              WHERE post_id IN (SELECT post_id FROM posts)
        UNION SELECT post_id, 'repeated' FROM filed GROUP BY post_id HAVING count(*) > 1
    )
    SELECT *, (SELECT count(*) FROM posts WHERE posts.post_id = problems.post_id) AS store_rows,
           (SELECT count(*) FROM filed WHERE filed.post_id = problems.post_id) AS cluster_rows
    FROM problems
"""

TOPIC_WEEKLY_TREND = f"""
    WITH weekly AS (
        SELECT brand, result, topic, date_trunc('week', day)::DATE AS week_start, count(*) AS num_posts
        FROM ({CLUSTER_MEMBERS}) JOIN (SELECT post_id, min(created_date) AS day FROM posts GROUP BY ALL) USING (post_id)
        GROUP BY ALL
    ), week_before AS (
        SELECT brand, result, topic, week_start + 7 AS week_start, num_posts AS previous_posts FROM weekly
    )
    SELECT weekly.*, num_posts / sum(num_posts) OVER (PARTITION BY brand, result, week_start) AS share,
           coalesce(previous_posts, 0) AS previous_posts
    FROM weekly LEFT JOIN week_before USING (brand, result, topic, week_start)
"""

TOPIC_WORD_USAGE = f"""
    WITH listed AS (
        SELECT brand, result, topic, generate_subscripts(words, 1)::INTEGER AS word_pos, unnest(words) AS word
        FROM ({CLUSTER_LISTING})
    ), texts AS (
        SELECT member.*, {TOKENS} AS tokens FROM ({CLUSTER_MEMBERS}) member JOIN posts USING (post_id)
    )
    SELECT listed.*, count(DISTINCT post_id) AS members,
           count(DISTINCT post_id) FILTER (list_contains(tokens, word)) AS uses
    FROM listed LEFT JOIN texts USING (brand, result, topic) GROUP BY ALL
"""

TOPIC_COHERENCE = f"""
    WITH topics AS ({STORED_TOPIC_WORDS}), listed AS (
        SELECT brand, result, topic, word, min(place) AS place
        FROM (SELECT *, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM topics)
        WHERE word <> '' GROUP BY ALL
    ), pairs AS (
        SELECT brand, result, topic, count(*) AS with_a, count(*) FILTER (list_contains(tokens, b.word)) AS with_both
        FROM listed a JOIN listed b USING (brand, result, topic)
        JOIN (SELECT brand, result, {TOKENS} AS tokens FROM posts) USING (brand, result)
        WHERE a.place < b.place AND list_contains(tokens, a.word) GROUP BY brand, result, topic, a.word, b.word
    ), scores AS (
        SELECT brand, result, topic, count(*) AS num_pairs, sum(ln((with_both + 1) / with_a)) AS coherence
        FROM pairs GROUP BY ALL
    ), sizes AS (
        SELECT brand, result, topic, count(*) AS num_words FROM listed GROUP BY ALL
    )
    SELECT brand, result, topic, coalesce(num_words, 0)::INTEGER AS num_words,
           coalesce(num_pairs, 0)::INTEGER AS num_pairs, coherence
    FROM topics LEFT JOIN sizes USING (brand, result, topic) LEFT JOIN scores USING (brand, result, topic)
"""
