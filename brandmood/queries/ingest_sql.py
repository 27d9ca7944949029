"""DuckDB SQL equivalents of the queries in ``brandmood.queries.ingest``, plus shared subqueries."""

MESSAGE_FIELDS = r"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS post
        FROM messages
    ), written AS (
        SELECT *, post ->> '$.id_str' AS id, post ->> '$.created_at' AS time, post ->> '$.user.id_str' AS author,
               post ->> '$.quoted_status.id_str' AS quoted
        FROM objects
    )
    SELECT msg_id, msg_value, ingest_ts, post IS NOT NULL AS is_object,
           coalesce(json_type(post, '$.user') = 'OBJECT', false) AS has_user,
           CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS post_id,
           CASE WHEN regexp_full_match(time, '[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
                     AND time[22:25] <= '1800' AND time[24:25] < '60'
                THEN try_strptime(time[5:], '%b %d %H:%M:%S %z %Y') END AS created_at,
           try_strptime(time[5:11] || time[27:], '%b %d %Y')::DATE AS created_date,
           post ->> '$.text' AS text,
           post ->> '$.quoted_status.text' AS quoted_text,
           CASE WHEN regexp_full_match(quoted, '[0-9]+') THEN try_cast(quoted AS BIGINT) END AS quoted_id,
           CASE WHEN regexp_full_match(author, '[0-9]+') THEN try_cast(author AS BIGINT) END AS user_id,
           coalesce(post ->> '$.user.location', 'None') AS user_location,
           CASE WHEN json_type(post, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(post ->> '$.retweet_count' AS BIGINT) END AS retweet_count,
           CASE WHEN json_type(post, '$.favorite_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(post ->> '$.favorite_count' AS BIGINT) END AS fav_count
    FROM written
"""

VALID_POSTS = f"""
    SELECT * FROM ({MESSAGE_FIELDS})
    WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL AND has_user
"""

MATCHED_POSTS = f"""
    SELECT *, coalesce(own_brand, quoted_brand) AS brand
    FROM (
        SELECT *,
               (SELECT arg_min(brand, list_rank) FROM brands WHERE contains(text, brand)) AS own_brand,
               (SELECT arg_min(brand, list_rank) FROM brands WHERE contains(quoted_text, brand)) AS quoted_brand
        FROM ({VALID_POSTS})
    )
"""

# WORD_CONTRIBUTIONS and TEXT_SCORES require a relation texts(id, text).
WORD_CONTRIBUTIONS = r"""
    WITH listed AS (SELECT id, regexp_extract_all(lower(text), '[\p{L}'']+') AS words FROM texts),
    placed AS (SELECT id, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM listed),
    known AS (
        SELECT *, IF(kind = 'booster', valence, 0) AS boost FROM placed LEFT JOIN lexicon USING (term)
    ), in_context AS (
        SELECT id, term, kind, valence,
               lag(boost, 1, 0) OVER post + 0.95 * lag(boost, 2, 0) OVER post
                   + 0.9 * lag(boost, 3, 0) OVER post AS boosts,
               count(*) FILTER (kind = 'negation') OVER (post ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) > 0 AS negated
        FROM known WINDOW post AS (PARTITION BY id ORDER BY place)
    )
    SELECT id, term, negated, (valence + sign(valence) * boosts) * IF(negated, -0.74, 1) AS contribution
    FROM in_context WHERE kind = 'word'
"""

TEXT_SCORES = f"""
    WITH sums AS (
        SELECT id, count(contribution)::INTEGER AS hits, coalesce(sum(contribution), 0) AS s
        FROM texts LEFT JOIN ({WORD_CONTRIBUTIONS}) USING (id) GROUP BY id
    )
    SELECT id, hits, round(s / sqrt(s * s + 15), 4) + 0.0 AS score,
           CASE WHEN score < -0.25 THEN 'neg' WHEN score > 0.25 THEN 'pos' ELSE 'neu' END AS result
    FROM sums
"""

PARSE_POSTS = f"""
    SELECT msg_id, post_id, created_at, created_date, text, quoted_text, user_id, user_location,
           retweet_count, fav_count
    FROM ({VALID_POSTS})
"""

REJECTED_MESSAGES = rf"""
    SELECT msg_id,
           CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\n\v\f\r]*') THEN 'empty'
                WHEN NOT is_object THEN 'not_json'
                WHEN post_id IS NULL THEN 'bad_id'
                WHEN created_at IS NULL THEN 'bad_time'
                WHEN text IS NULL THEN 'no_text'
                WHEN NOT has_user THEN 'no_user' END AS reason,
           msg_value, ingest_ts
    FROM ({MESSAGE_FIELDS}) WHERE reason IS NOT NULL
"""

BRAND_MATCH = f"""
    SELECT msg_id, post_id, brand,
           CASE WHEN own_brand IS NOT NULL THEN 'text' WHEN brand IS NOT NULL THEN 'quote' ELSE 'none' END AS matched_in
    FROM ({MATCHED_POSTS})
"""

BRAND_MATCH_LOSSES = f"""
    WITH named AS (
        SELECT brands.brand, post.brand AS winner, post.msg_id,
               (contains(text, brands.brand) OR contains(quoted_text, brands.brand)) IS TRUE AS exactly
        FROM brands LEFT JOIN ({MATCHED_POSTS}) post
          ON contains(lower(text), lower(brands.brand)) OR contains(lower(quoted_text), lower(brands.brand))
    )
    SELECT brand, count(msg_id) FILTER (winner = brand) AS credited,
           count(msg_id) FILTER (exactly AND winner <> brand) AS lost_to_other,
           count(msg_id) FILTER (NOT exactly) AS lost_to_case
    FROM named GROUP BY brand
"""

ASCII_TEXT = f"""
    WITH spelled AS (SELECT msg_id, string_split(text, '') AS glyphs FROM ({VALID_POSTS})),
    placed AS (SELECT msg_id, unnest(glyphs) AS glyph, generate_subscripts(glyphs, 1) AS place FROM spelled)
    SELECT msg_id,
           coalesce(string_agg(IF(unicode(glyph) > 127, replacement, glyph), '' ORDER BY place), '') AS ascii_text,
           (count(replacement) FILTER (unicode(glyph) > 127))::INTEGER AS replaced,
           (count(*) FILTER (unicode(glyph) > 127 AND replacement IS NULL))::INTEGER AS dropped
    FROM spelled LEFT JOIN placed USING (msg_id) LEFT JOIN ascii_map USING (glyph) GROUP BY msg_id
"""

POST_SENTIMENT = f"""
    WITH texts AS (SELECT msg_id AS id, post_id, text FROM ({VALID_POSTS}))
    SELECT id AS msg_id, post_id, hits, score, result FROM texts JOIN ({TEXT_SCORES}) USING (id)
"""

INGEST_OUTCOMES = f"""
    WITH matched AS (
        SELECT msg_id, post_id, brand,
               row_number() OVER (PARTITION BY post_id, brand IS NULL ORDER BY ingest_ts, msg_id) AS delivery
        FROM ({MATCHED_POSTS})
    )
    SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS received, count(*) - count(post_id) AS rejected,
           count(post_id) - count(brand) AS unbranded, count(brand) AS kept,
           count(brand) FILTER (delivery > 1) AS repeats
    FROM messages LEFT JOIN matched USING (msg_id) GROUP BY hour_start
"""

CHANNEL_OUTAGES = f"""
    WITH firsts AS (
        SELECT * FROM ({VALID_POSTS}) QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingest_ts, msg_id) = 1
    ), gaps AS (
        SELECT lag(ingest_ts) OVER (ORDER BY ingest_ts) AS gap_start, ingest_ts AS gap_end FROM firsts
        QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 60000000
    ), delays AS (
        SELECT gap_start, gap_end, (epoch_us(ingest_ts) - epoch_us(created_at)) // 1000 AS ms
        FROM gaps LEFT JOIN firsts ON created_at >= gap_start AND created_at < gap_end AND ingest_ts >= gap_end
    )
    SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms,
           (SELECT count(*) FROM messages WHERE ingest_ts > gap_start AND ingest_ts < gap_end) AS stray_messages,
           count(ms) AS backlog, list(ms ORDER BY ms)[(count(ms) + 1) // 2] AS median_ms, max(ms) AS max_ms
    FROM delays GROUP BY gap_start, gap_end
"""

BRAND_COMENTIONS = f"""
    WITH firsts AS (SELECT * FROM ({VALID_POSTS}) QUALIFY msg_id = min(msg_id) OVER (PARTITION BY post_id)),
    named AS (SELECT msg_id, brand, list_rank FROM firsts JOIN brands ON contains(text, brand))
    SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS num_posts, count(*) FILTER (result = 'neg') AS neg,
           count(*) FILTER (result = 'neu') AS neu, count(*) FILTER (result = 'pos') AS pos, avg(score) AS avg_score
    FROM named a JOIN named b USING (msg_id) JOIN ({POST_SENTIMENT}) USING (msg_id)
    WHERE a.list_rank < b.list_rank GROUP BY ALL
"""

QUOTE_CHAIN_BRAND = f"""
    WITH RECURSIVE firsts AS MATERIALIZED (
        SELECT * FROM ({MATCHED_POSTS}) QUALIFY msg_id = min(msg_id) OVER (PARTITION BY post_id)
    ), reached AS (
        SELECT post_id, brand, IF(own_brand IS NULL, 1, 0) AS hops FROM firsts WHERE brand IS NOT NULL
        UNION ALL
        SELECT firsts.post_id, reached.brand, hops + 1
        FROM firsts JOIN reached ON firsts.quoted_id = reached.post_id WHERE firsts.brand IS NULL
    )
    SELECT post_id, reached.brand, hops FROM firsts LEFT JOIN reached USING (post_id)
"""
