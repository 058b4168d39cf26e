"""DuckDB reference queries used by the tests to verify the suggestion jobs.

The queries favor readability over performance and are intended only for small test tables.
"""

from asklake.plans.sql import (
    LATEST_QUESTIONS,
    LINK_EDGES,
    QUESTION_KEYWORDS,
    USER_KEYWORDS,
    USER_TOPICS,
)
from asklake.plans.users.sql import (
    CHOSEN_FAVORITES,
    USER_INTEREST_PROFILES,
    USERS_LATEST_EXPORT,
)

PAIR_SHARED_INTERESTS = f"""
WITH profiles AS ({USER_INTEREST_PROFILES})
SELECT user_a, user_b,
    coalesce(list_sort(list_intersect(a.topics, b.topics)), []) AS shared_topics,
    coalesce(list_sort(list_intersect(a.keywords, b.keywords)), []) AS shared_keywords,
    CASE WHEN len(a.topics) > 0 AND len(b.topics) > 0
        THEN len(shared_topics) / least(len(a.topics), len(b.topics)) END AS topic_overlap
FROM ({LINK_EDGES})
LEFT JOIN profiles AS a ON a.user_id = user_a
LEFT JOIN profiles AS b ON b.user_id = user_b
"""

PAIR_PROFILE_MATCH = f"""
WITH favorites AS (
    SELECT user_id, list(field || '=' || value) AS favorites FROM ({CHOSEN_FAVORITES}) GROUP BY 1
),
profiles AS (
    SELECT user_id, coalesce(favorites, []) AS favorites, list_where(
        ['sports', 'tech', 'video'],
        [flag IS NOT DISTINCT FROM 'True' FOR flag IN [sports, tech, video]]
    ) AS flags
    FROM ({USERS_LATEST_EXPORT}) LEFT JOIN favorites USING (user_id)
)
SELECT user_a, user_b, list_sort(list_intersect(a.flags, b.flags)) AS shared_flags,
    list_sort(list_intersect(a.favorites, b.favorites)) AS shared_favorites,
    (len(shared_flags) + len(shared_favorites))::INT AS match_count
FROM ({LINK_EDGES})
JOIN profiles AS a ON a.user_id = user_a
JOIN profiles AS b ON b.user_id = user_b
"""

PAIR_QUESTION_SUGGESTIONS = f"""
WITH matches AS (
    SELECT user_a, user_b, id, count(DISTINCT keyword)::INT AS matched
    FROM (SELECT user_a, user_b, unnest(shared_keywords) AS keyword FROM ({PAIR_SHARED_INTERESTS}))
    JOIN ({QUESTION_KEYWORDS}) USING (keyword)
    GROUP BY user_a, user_b, id
)
SELECT user_a, user_b,
    row_number() OVER (
        PARTITION BY user_a, user_b ORDER BY matched DESC, upvotes DESC NULLS LAST, id
    )::INT AS rank,
    id AS question_id, title, upvotes, matched
FROM matches JOIN ({LATEST_QUESTIONS}) USING (id)
QUALIFY rank <= 3
"""

USER_QUESTION_SUGGESTIONS = f"""
WITH matches AS (
    SELECT DISTINCT user_id, id
    FROM ({USER_KEYWORDS}) JOIN ({QUESTION_KEYWORDS}) USING (topic, keyword)
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY upvotes DESC NULLS LAST, id)::INT AS rank,
    id AS question_id, title, upvotes
FROM matches JOIN ({LATEST_QUESTIONS}) USING (id)
QUALIFY rank <= 10
"""

USER_TOPIC_RECOMMENDATIONS = f"""
WITH edges AS ({LINK_EDGES}), followed AS ({USER_TOPICS}),
neighbours(user_id, neighbour, similarity) AS (
    SELECT * FROM edges UNION ALL SELECT user_b, user_a, similarity FROM edges
),
candidates AS (
    SELECT neighbours.user_id, topic, count(*) AS supporters, sum(similarity) AS score
    FROM neighbours JOIN followed ON followed.user_id = neighbour
    GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, topic)::INT AS rank,
    topic, supporters, score
FROM candidates ANTI JOIN followed USING (user_id, topic)
QUALIFY rank <= 3
"""
