"""DuckDB reference queries used by the tests to verify the topic jobs."""

from asklake.plans.sql import QUESTION_KEYWORDS, USER_KEYWORDS, USER_TOPICS

TOPIC_KEYWORDS = """
SELECT topic, keyword, count(DISTINCT row_no) AS row_count,
    list_sort(list(DISTINCT source)) AS sources, count(*) OVER (PARTITION BY topic) AS topic_size
FROM (SELECT row_no, source, topic, unnest(keywords) AS keyword FROM trusted_questions)
WHERE topic IS NOT NULL AND keyword IS NOT NULL
GROUP BY topic, keyword
"""

TOPIC_FREQUENCY = f"""
WITH followed AS ({USER_TOPICS})
SELECT topic, count(*) AS frequency,
    count(*) / (SELECT count(DISTINCT user_id) FROM followed) AS share,
    row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS rank
FROM followed GROUP BY topic
"""

TOPIC_SIMILARITY = f"""
WITH followed AS (SELECT *, count(*) OVER (PARTITION BY topic) AS users FROM ({USER_TOPICS}))
SELECT a.topic AS topic_a, b.topic AS topic_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared, count(*) / least(a.users, b.users) AS similarity
FROM followed AS a JOIN followed AS b ON a.user_id = b.user_id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.users, b.users
HAVING similarity >= 0.1::DOUBLE
"""

TOPIC_SUPPLY_DEMAND = f"""
WITH offered AS (SELECT DISTINCT topic, keyword FROM ({QUESTION_KEYWORDS})),
wanted AS (SELECT DISTINCT topic, keyword FROM ({USER_KEYWORDS})),
mentions AS (
    SELECT topic, 'question' AS kind
    FROM (SELECT DISTINCT topic, id FROM trusted_questions WHERE id IS NOT NULL)
    UNION ALL SELECT topic, 'user' FROM ({USER_TOPICS})
    UNION ALL SELECT topic, 'offered' FROM offered
    UNION ALL SELECT topic, 'wanted' FROM wanted
    UNION ALL SELECT topic, 'unserved' FROM wanted ANTI JOIN offered USING (topic, keyword)
)
SELECT topic, count(*) FILTER (kind = 'question') AS questions,
    count(*) FILTER (kind = 'user') AS users,
    count(*) FILTER (kind = 'offered') AS offered_keywords,
    count(*) FILTER (kind = 'wanted') AS wanted_keywords,
    count(*) FILTER (kind = 'unserved') AS unserved_keywords,
    questions / nullif(users, 0) AS questions_per_user
FROM mentions WHERE topic IS NOT NULL GROUP BY topic
"""

EXACT_TOPIC_STATS = """
SELECT topic, count(*) AS row_count, count(DISTINCT author) AS authors,
    list_unique(flatten(list(coalesce(keywords, [])))) AS keywords,
    coalesce(list(upvotes ORDER BY upvotes) FILTER (upvotes IS NOT NULL), []) AS upvotes
FROM trusted_questions WHERE topic IS NOT NULL GROUP BY topic
"""
