"""DuckDB reference queries that the tests use to verify the Reddit jobs."""

from asklake.plans.sql import (
    clean_text_sql,
    lookup_topic_sql,
    epoch_to_timestamp_sql,
    tokenize_sql,
)

IS_DAILY_FILE = (
    "starts_with(name, 'reddit/daily_top_posts/') AND ends_with(name, '.json')"
)
POST_TEXT = (
    f"coalesce(nullif({clean_text_sql('selftext')}, ''), {clean_text_sql('title')})"
)
HAS_REQUIRED_FIELDS = "id IS NOT NULL AND author IS NOT NULL AND title IS NOT NULL"
POST_TOPIC = lookup_topic_sql("reddit", "subreddit")

LATEST_POSTS = """
SELECT * FROM reddit_posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_no DESC) = 1
"""

COMPLETE_POSTS = f"""
SELECT * FROM reddit_posts WHERE {HAS_REQUIRED_FIELDS}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_no DESC) = 1
"""


def build_ngrams_sql(relation: str) -> str:
    """Build SQL for the distinct 1- to 3-grams (``doc, gram``) of a ``doc, text`` relation."""
    return f"""
    SELECT DISTINCT doc, gram
    FROM (
        SELECT doc, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS gram
        FROM (
            SELECT doc, word AS w1, lead(word, 1) OVER text AS w2, lead(word, 2) OVER text AS w3
            FROM ({tokenize_sql(relation)})
            WINDOW text AS (PARTITION BY doc ORDER BY place)
        )
    )
    WHERE gram IS NOT NULL
    """


def keyword_lists(
    ngram_relation: str, max_keywords: int, predicate: str = "true"
) -> str:
    """Build SQL for ``doc, keywords`` from each document's ``max_keywords`` rarest n-grams.

    Selected n-grams that are too short, all digits or fail ``predicate`` are then dropped.
    Documents with no remaining keywords are omitted.
    """
    return f"""
    SELECT doc, list(gram ORDER BY doc_freq, gram) AS keywords
    FROM (
        SELECT doc, gram, doc_freq FROM {ngram_relation} JOIN vocabulary USING (gram)
        WHERE doc_freq < (SELECT count(*) FROM posts)
        QUALIFY row_number() OVER (PARTITION BY doc ORDER BY doc_freq, gram) <= {max_keywords}
    )
    WHERE length(gram) >= 4 AND NOT regexp_full_match(gram, '[0-9]+') AND {predicate}
    GROUP BY doc
    """


WITH_VOCABULARY = f"""
WITH posts AS (SELECT *, id AS doc, {POST_TEXT} AS text FROM ({COMPLETE_POSTS})),
grams AS ({build_ngrams_sql("posts")}),
vocabulary AS (
    SELECT gram, row_number() OVER (ORDER BY count(*) DESC, gram)::INT AS rank,
        count(*) AS doc_freq, ln(((SELECT count(*) FROM posts) + 1) / (count(*) + 1)) AS idf
    FROM grams GROUP BY gram HAVING count(*) >= 3
    QUALIFY rank <= 10000
)
"""

DAILY_POSTS = f"""
WITH listings AS (
    SELECT name, unnest(map_entries(from_json(
        CASE WHEN json_valid(content) THEN content END, '"MAP(VARCHAR, JSON[])"'
    ))) AS listing
    FROM landing_files WHERE {IS_DAILY_FILE}
),
children AS (
    SELECT name, listing.key AS subreddit, unnest(listing.value) -> 'data' AS post,
        generate_subscripts(listing.value, 1)::INT AS position
    FROM listings
)
SELECT name AS file_name, subreddit, position, post ->> 'id' AS id, post ->> 'author' AS author,
    post ->> 'title' AS title, post ->> 'selftext' AS selftext, (post ->> 'score')::BIGINT AS score,
    (post ->> 'num_comments')::BIGINT AS num_comments,
    (post ->> 'upvote_ratio')::DOUBLE AS upvote_ratio,
    {epoch_to_timestamp_sql("(post ->> 'created_utc')::DOUBLE")} AS created_utc_ts
FROM children
"""

DECODED_NOTIFICATIONS = f"""
WITH envelopes AS (
    SELECT message_id, published_at, count(*) AS deliveries,
        CASE WHEN json_valid(body) THEN body END AS envelope
    FROM landing_notices GROUP BY message_id, published_at, body
),
texts AS (
    SELECT *, CASE WHEN json_type(data) = 'VARCHAR' THEN data ->> '$' END AS text
    FROM (
        SELECT *, CASE WHEN coalesce(json_type(envelope, '$.message'), 'NULL') = 'NULL'
            THEN envelope -> '$.data.message.data' ELSE envelope -> '$.message.data' END AS data
        FROM envelopes
    )
),
payloads AS (
    SELECT *, payload ->> 'bucket' AS bucket, payload ->> 'name' AS name
    FROM (SELECT *, try(decode(from_base64(text))::JSON) AS payload FROM texts)
)
SELECT message_id, published_at, deliveries,
    CASE WHEN text IS NULL THEN 'bad_envelope'
        WHEN bucket IS NULL OR name IS NULL THEN 'bad_payload'
        WHEN {IS_DAILY_FILE} THEN 'accepted' ELSE 'ignored' END AS status,
    CASE WHEN name IS NOT NULL THEN bucket END AS bucket,
    CASE WHEN bucket IS NOT NULL THEN name END AS name
FROM payloads
"""

REDDIT_CLEAN_POSTS = f"""
SELECT id, subreddit, {clean_text_sql("title")} AS title_clean, {clean_text_sql("selftext")} AS selftext_clean,
    {POST_TEXT} AS text, {epoch_to_timestamp_sql("floor(created_utc)")} AS created_utc_ts, score, upvote_ratio
FROM ({COMPLETE_POSTS})
"""

REDDIT_POST_GRAMS = f"""
{WITH_VOCABULARY},
token_lists AS (
    SELECT doc, list(word ORDER BY place) AS tokens FROM ({tokenize_sql("posts")}) GROUP BY doc
),
gram_lists AS (SELECT doc, list(gram ORDER BY gram) AS grams FROM grams GROUP BY doc)
SELECT id, coalesce(tokens, []) AS tokens, coalesce(grams, []) AS grams
FROM posts LEFT JOIN token_lists USING (doc) LEFT JOIN gram_lists USING (doc)
"""

REDDIT_VOCABULARY = f"{WITH_VOCABULARY} SELECT * FROM vocabulary"

REDDIT_GRAM_FREQUENCIES = f"""
{WITH_VOCABULARY}
SELECT gram, count(*) AS doc_freq, (SELECT count(*) FROM posts) AS post_count
FROM grams GROUP BY gram
"""

REDDIT_TFIDF_FEATURES = f"""
{WITH_VOCABULARY},
vectors AS (
    SELECT doc, list(rank - 1 ORDER BY rank) AS indices, list(idf ORDER BY rank) AS weights
    FROM grams JOIN vocabulary USING (gram) GROUP BY doc
)
SELECT id, (SELECT count(*) FROM vocabulary)::INT AS size,
    coalesce(indices, []) AS indices, coalesce(weights, []) AS weights
FROM posts LEFT JOIN vectors USING (doc)
"""

REDDIT_HISTORIC_TO_TRUSTED = f"""
{WITH_VOCABULARY}
SELECT 'reddit' AS source, subreddit, {POST_TOPIC} AS topic, id, author, title, keywords,
    score AS upvotes, num_comments, {epoch_to_timestamp_sql("floor(created_utc)")} AS created_utc_ts,
    NULL::VARCHAR AS correct_answer, NULL::VARCHAR[] AS incorrect_answers
FROM posts JOIN ({keyword_lists("grams", 4)}) USING (doc)
"""

_EXCLUDES_FILLER_WORDS = (
    r"NOT regexp_matches(gram, '\b(oh|much|want|one|thing|dont|find|please|thanks)\b')"
)

REDDIT_TO_EXPLOITATION = f"""
{WITH_VOCABULARY}
SELECT 'reddit' AS source, subreddit, {POST_TOPIC} AS topic, title, keywords, score AS upvotes,
    num_comments, {epoch_to_timestamp_sql("floor(created_utc)")} AS created_utc_ts
FROM posts JOIN ({keyword_lists("grams", 3, _EXCLUDES_FILLER_WORDS)}) USING (doc)
"""

REDDIT_TOP_POSTS = f"""
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank,
    id, author, title, score, num_comments
FROM ({LATEST_POSTS})
QUALIFY rank <= 1000
"""

REDDIT_DAILY_TOP_LANDING = f"""
SELECT day, subreddit,
    row_number() OVER (PARTITION BY day, subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank,
    id, author, title, score, num_comments
FROM (SELECT *, {epoch_to_timestamp_sql("floor(created_utc)")}::DATE AS day FROM ({LATEST_POSTS}))
WHERE day IS NOT NULL
QUALIFY rank <= 10
"""

REDDIT_DAILY_BACKFILL = rf"""
SELECT file_name, subreddit, position,
    try_cast(
        regexp_extract(file_name, '^reddit/daily_top_posts/(\d\d\d\d-\d\d-\d\d)/', 1) AS DATE
    ) AS ingest_date,
    {POST_TOPIC} AS topic, id, author, title, selftext, score, num_comments, upvote_ratio,
    created_utc_ts
FROM ({DAILY_POSTS})
"""

REDDIT_DAILY_MERGE_TRUSTED = f"""
WITH stored AS (
    SELECT * FROM trusted_questions WHERE source = 'reddit' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
),
arrived AS (
    SELECT * FROM ({DAILY_POSTS}) WHERE {HAS_REQUIRED_FIELDS}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY file_name DESC, subreddit DESC, position DESC
    ) = 1
)
SELECT id, 'kept' AS action, original_topic, topic, author, title, keywords, upvotes, num_comments,
    created_utc_ts
FROM stored ANTI JOIN arrived USING (id)
UNION ALL
SELECT id, 'updated', original_topic, topic, stored.author, stored.title, keywords, arrived.score,
    arrived.num_comments, stored.created_utc_ts
FROM stored JOIN arrived USING (id)
UNION ALL
SELECT id, 'inserted', subreddit, {POST_TOPIC}, author, title, NULL, score, num_comments,
    created_utc_ts
FROM arrived ANTI JOIN stored USING (id)
"""

LANDING_NOTICE_DECODE = f"""
SELECT message_id, deliveries, status, bucket, name FROM ({DECODED_NOTIFICATIONS})
"""

LANDING_RECONCILIATION = f"""
WITH landed AS (SELECT bucket, name, landed_at FROM landing_files WHERE {IS_DAILY_FILE}),
announced AS (
    SELECT bucket, name, count(*) AS notices, min(published_at) AS first_notice_at
    FROM ({DECODED_NOTIFICATIONS}) WHERE status = 'accepted' GROUP BY bucket, name
)
SELECT bucket, name,
    CASE WHEN notices IS NULL THEN 'unannounced'
        WHEN landed_at IS NULL THEN 'missing_file' ELSE 'ok' END AS status,
    coalesce(notices, 0) AS notices, first_notice_at, landed_at
FROM landed FULL JOIN announced USING (bucket, name)
"""
