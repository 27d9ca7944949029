"""DuckDB SQL equivalents of the queries in ``brandmood.queries.reports``."""

from brandmood.queries.ingest_sql import TEXT_SCORES, WORD_CONTRIBUTIONS
from brandmood.queries.words_sql import TOKENS

LABEL_COUNTS = """
    count(*) FILTER (result = 'neg') AS neg, count(*) FILTER (result = 'neu') AS neu,
    count(*) FILTER (result = 'pos') AS pos
"""
LABELLED_POSTS = "SELECT * FROM posts WHERE result IN ('neg', 'neu', 'pos')"

REQUEST_VALIDATION = r"""
    SELECT request_id, brand_txt AS brand,
           CASE WHEN regexp_matches(from_date, '^\d\d/\d\d/\d{4}') AND from_date[7:10] <> '0000'
                THEN try_strptime(from_date[:10], '%m/%d/%Y')::DATE END AS from_day,
           CASE WHEN regexp_matches(to_date, '^\d\d/\d\d/\d{4}') AND to_date[7:10] <> '0000'
                THEN try_strptime(to_date[:10], '%m/%d/%Y')::DATE END AS to_day,
           CASE WHEN coalesce(brand_txt, '') = '' THEN 'no_brand' WHEN from_day IS NULL THEN 'bad_from'
                WHEN to_day IS NULL THEN 'bad_to' WHEN from_day > to_day THEN 'reversed' ELSE 'ok' END AS status
    FROM report_requests
"""

# Requires a relation stored(brand, result, created_date).
RANGE_COUNTS = f"""
    SELECT request_id, form.brand, from_day, to_day, {LABEL_COUNTS}
    FROM ({REQUEST_VALIDATION}) form
    LEFT JOIN stored ON stored.brand = form.brand AND created_date BETWEEN from_day AND to_day
    WHERE status = 'ok' GROUP BY ALL
"""

LATEST_POSTS = f"""
    SELECT brand, result,
           (row_number() OVER (
               PARTITION BY brand, result ORDER BY post_id DESC, text NULLS LAST, created_date
           ))::INTEGER AS recency,
           post_id, text, created_date
    FROM ({LABELLED_POSTS}) QUALIFY recency <= 3
"""

RANGE_REPORT = f"""
    WITH stored AS (FROM posts), latest AS (
        SELECT brand, list(text ORDER BY recency) FILTER (result = 'neg') AS latest_neg,
               list(text ORDER BY recency) FILTER (result = 'neu') AS latest_neu,
               list(text ORDER BY recency) FILTER (result = 'pos') AS latest_pos
        FROM ({LATEST_POSTS}) GROUP BY brand
    )
    SELECT counts.*, coalesce(latest_neg, []) AS latest_neg, coalesce(latest_neu, []) AS latest_neu,
           coalesce(latest_pos, []) AS latest_pos
    FROM ({RANGE_COUNTS}) counts LEFT JOIN latest USING (brand)
"""

BRAND_COVERAGE = """
    SELECT brand, list_rank, count(post_id) AS num_posts, min(created_date) AS first_date,
           max(created_date) AS last_date, count(DISTINCT created_date) AS active_days,
           coalesce(last_date - first_date + 1 - active_days, 0) AS silent_days
    FROM brands FULL JOIN posts USING (brand) GROUP BY brand, list_rank
"""

SENTIMENT_SHARES = f"""
    WITH counts AS (
        SELECT brand, {LABEL_COUNTS}, count(*) FILTER (coalesce(result, '') NOT IN ('neg', 'neu', 'pos')) AS other
        FROM posts GROUP BY brand
    )
    SELECT *, neg / nullif(neg + neu + pos, 0) AS neg_share, neu / nullif(neg + neu + pos, 0) AS neu_share,
           pos / nullif(neg + neu + pos, 0) AS pos_share
    FROM counts
"""

LABEL_THRESHOLD_SWEEP = """
    SELECT brand, pct::INTEGER AS threshold_pct, count(*) FILTER (sentiment_score < -pct / 100) AS neg,
           count(*) FILTER (abs(sentiment_score) <= pct / 100) AS neu,
           count(*) FILTER (sentiment_score > pct / 100) AS pos
    FROM (SELECT brand, sentiment_score, unnest(range(5, 55, 5)) AS pct FROM posts WHERE sentiment_score IS NOT NULL)
    GROUP BY ALL
"""

SENTIMENT_BY_LOCATION = rf"""
    SELECT brand, IF(coalesce(place, '') IN ('', 'none'), 'None', place) AS location, count(*) AS num_posts,
           count(DISTINCT user_id) AS num_users, {LABEL_COUNTS}, avg(sentiment_score) AS avg_score
    FROM (SELECT *, lower(trim(regexp_replace(user_location, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS place FROM posts)
    GROUP BY ALL
"""

AUTHOR_BALANCED_SENTIMENT = """
    WITH weighted AS (
        SELECT *, count(*) OVER (PARTITION BY brand, user_id) AS author_posts,
               1 + greatest(coalesce(retweet_count, 0), 0) + greatest(coalesce(fav_count, 0), 0) AS reach
        FROM posts WHERE user_id IS NOT NULL AND sentiment_score IS NOT NULL
    )
    SELECT brand, count(*) AS num_posts, count(DISTINCT user_id) AS num_users, avg(sentiment_score) AS post_avg,
           sum(sentiment_score / author_posts) / num_users AS author_avg,
           sum(sentiment_score * reach) / sum(reach) AS reach_avg, max(author_posts) / num_posts AS top_author_share
    FROM weighted GROUP BY brand
"""

SENTIMENT_DRIVERS = f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS id, brand, text FROM posts)
    SELECT brand, term, count(*) AS occurrences, count(DISTINCT id) AS num_posts, count(*) FILTER (negated) AS negated,
           sum(contribution) AS contribution
    FROM texts JOIN ({WORD_CONTRIBUTIONS}) USING (id) GROUP BY brand, term
"""

LEXICON_CANDIDATES = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS id, text, sentiment_score FROM posts WHERE sentiment_score IS NOT NULL
    ), gaps AS (
        SELECT unnest(list_distinct(regexp_extract_all(lower(text), '[\p{{L}}'']+'))) AS term,
               sentiment_score - score AS gap
        FROM texts JOIN ({TEXT_SCORES}) USING (id)
    )
    SELECT term, count(*) AS num_posts, avg(gap) AS avg_gap, sqrt(var_samp(gap) / count(*)) AS std_error,
           IF(avg_gap > 0, 'pos', 'neg') AS leaning
    FROM gaps ANTI JOIN lexicon USING (term)
    GROUP BY term HAVING num_posts >= 20 AND abs(avg_gap) - 3 * std_error > 0.05
"""

TOP_ENGAGED_POSTS = f"""
    WITH best AS (
        SELECT *, coalesce(retweet_count, 0) + coalesce(fav_count, 0) AS engagement FROM ({LABELLED_POSTS})
        QUALIFY row_number() OVER (PARTITION BY brand, result, post_id ORDER BY engagement DESC, text NULLS LAST) = 1
    )
    SELECT brand, result,
           (row_number() OVER (PARTITION BY brand, result ORDER BY engagement DESC, post_id DESC))::INTEGER
               AS post_rank,
           post_id, engagement, text
    FROM best QUALIFY post_rank <= 10
"""

TOP_AUTHORS = f"""
    WITH authors AS (
        SELECT brand, result, user_id, count(DISTINCT post_id) AS num_posts, min(created_date) AS first_date,
               max(created_date) AS last_date
        FROM ({LABELLED_POSTS}) WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT brand, result,
           (row_number() OVER (PARTITION BY brand, result ORDER BY num_posts DESC, user_id))::INTEGER AS author_rank,
           user_id, num_posts, num_posts / sum(num_posts) OVER (PARTITION BY brand, result) AS share,
           first_date, last_date
    FROM authors QUALIFY author_rank <= 10
"""

DAILY_SENTIMENT_TREND = """
    WITH calendar AS (
        SELECT brand, unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS day
        FROM posts GROUP BY brand
    )
    SELECT calendar.brand, day AS created_date,
           count(*) FILTER (posts.created_date = day AND result = 'neg') AS neg,
           count(*) FILTER (posts.created_date = day AND result = 'neu') AS neu,
           count(*) FILTER (posts.created_date = day AND result = 'pos') AS pos,
           avg(sentiment_score) FILTER (posts.created_date = day) AS avg_score, avg(sentiment_score) AS avg_score_7d
    FROM calendar LEFT JOIN posts ON posts.brand = calendar.brand AND posts.created_date BETWEEN day - 6 AND day
    GROUP BY calendar.brand, day
"""

SHARE_OF_VOICE = f"""
    WITH weekly AS (
        SELECT date_trunc('week', created_date)::DATE AS week_start, brand, count(*) AS num_posts, {LABEL_COUNTS}
        FROM posts GROUP BY ALL
    )
    SELECT week_start, brand, num_posts, num_posts / sum(num_posts) OVER (PARTITION BY week_start) AS voice_share,
           (pos - neg) / num_posts AS net_sentiment,
           (rank() OVER (PARTITION BY week_start ORDER BY num_posts DESC))::INTEGER AS voice_rank
    FROM weekly
"""

NEGATIVE_SPIKES = """
    WITH daily AS (
        SELECT brand, created_date, count(*) AS neg,
               first(post_id ORDER BY coalesce(retweet_count, 0) DESC, post_id DESC) AS top_post_id
        FROM posts WHERE result = 'neg' GROUP BY ALL
    ), compared AS (
        SELECT brand, created_date, neg,
               (SELECT coalesce(sum(neg), 0) FROM daily earlier
                WHERE earlier.brand = daily.brand AND daily.created_date - earlier.created_date BETWEEN 1 AND 7
               )::BIGINT AS previous_neg,
               top_post_id
        FROM daily WHERE created_date - 7 >= (SELECT min(created_date) FROM posts WHERE posts.brand = daily.brand)
    )
    SELECT * FROM compared WHERE neg >= 5 AND 7 * neg >= 2 * previous_neg
"""

SPIKE_TERMS = f"""
    WITH held AS (
        SELECT brand, created_date AS day, unnest(list_distinct({TOKENS})) AS term FROM posts WHERE result = 'neg'
    ), counts AS (
        SELECT brand, created_date AS surge_date, term, count(*) FILTER (day = created_date) AS num_posts,
               count(*) FILTER (day < created_date) AS previous_posts,
               num_posts - previous_posts / greatest(previous_neg, 1) * neg AS excess
        FROM ({NEGATIVE_SPIKES}) JOIN held USING (brand)
        WHERE created_date - day BETWEEN 0 AND 7 GROUP BY brand, created_date, term, neg, previous_neg
    )
    SELECT brand, surge_date,
           (row_number() OVER (PARTITION BY brand, surge_date ORDER BY excess DESC, term))::INTEGER AS term_rank,
           term, num_posts, previous_posts, excess
    FROM counts WHERE excess > 0 QUALIFY term_rank <= 5
"""

AUTHOR_MOOD_SHIFTS = f"""
    WITH moods AS (
        SELECT brand, user_id, date_trunc('week', created_date)::DATE AS week_start, {LABEL_COUNTS},
               CASE WHEN pos > neg THEN 'pos' WHEN pos < neg THEN 'neg' ELSE 'neu' END AS mood
        FROM ({LABELLED_POSTS}) WHERE user_id IS NOT NULL GROUP BY brand, user_id, week_start
    )
    SELECT moods.brand, moods.week_start, coalesce(earlier.mood, 'new') AS previous_mood, moods.mood,
           count(*) AS authors
    FROM moods ASOF LEFT JOIN moods earlier
      ON moods.brand = earlier.brand AND moods.user_id = earlier.user_id AND moods.week_start > earlier.week_start
    GROUP BY ALL
"""
