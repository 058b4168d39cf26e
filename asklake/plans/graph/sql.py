"""DuckDB reference queries that the tests use to verify the graph jobs.

The queries favour clarity over performance and are intended for test-sized tables only.
"""

from asklake.plans.sql import (
    LATEST_QUESTIONS,
    LINK_EDGES,
    QUESTION_KEYWORDS,
    USER_KEYWORDS,
    USER_NAMES,
    USER_TOPICS,
)


def ranked_overlaps_sql(
    source_sql: str, node_col: str, item_col: str, min_similarity: float
) -> str:
    """Build a ``node, other, shared, similarity, rank`` query, filtered by ``min_similarity``."""
    return f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY node) AS size
        FROM (SELECT DISTINCT {node_col} AS node, {item_col} AS item FROM ({source_sql}))
    )
    SELECT a.node, b.node AS other, count(*) AS shared,
        count(*) / least(a.size, b.size) AS similarity,
        row_number() OVER (PARTITION BY a.node ORDER BY similarity DESC, b.node DESC)::INT AS rank
    FROM sets AS a JOIN sets AS b ON a.item = b.item AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING similarity >= {min_similarity}::DOUBLE
    """


QUESTION_OVERLAPS = ranked_overlaps_sql(QUESTION_KEYWORDS, "id", "keyword", 0.2)
USER_KEYWORD_OVERLAPS = ranked_overlaps_sql(USER_KEYWORDS, "user_id", "keyword", 0.1)

LINK_ARCS = f"""
SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS neighbour, similarity
FROM ({LINK_EDGES})
"""

GRAPH_LOAD_NODES = f"""
SELECT 'Question' AS label, id AS node_key, title AS name, source, author, upvotes, created_utc_ts
FROM ({LATEST_QUESTIONS})
UNION ALL BY NAME
SELECT 'User' AS label, user_id AS node_key, name FROM ({USER_NAMES})
UNION ALL BY NAME (
    SELECT 'Keyword' AS label, keyword AS node_key FROM ({QUESTION_KEYWORDS})
    UNION SELECT 'Keyword', keyword FROM ({USER_KEYWORDS})
    UNION SELECT 'Topic', topic FROM trusted_questions WHERE id IS NOT NULL AND topic IS NOT NULL
    UNION SELECT 'Topic', topic FROM ({USER_TOPICS})
)
"""

GRAPH_LOAD_EDGES = f"""
SELECT * FROM (
    SELECT 'HAS_KEYWORD' AS edge_type, id AS src, keyword AS dst FROM ({QUESTION_KEYWORDS})
    UNION SELECT 'HAS_TOPIC', id, topic FROM trusted_questions
    UNION SELECT 'BELONGS', keyword, topic FROM ({QUESTION_KEYWORDS})
    UNION SELECT 'INTERESTED_IN_KEYWORD', user_id, keyword FROM ({USER_KEYWORDS})
    UNION SELECT 'INTERESTED_IN_TOPIC', user_id, topic FROM user_interests
)
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

GRAPH_INCREMENTAL_UPSERT = f"""
WITH steps AS (
    SELECT step, source,
        unnest(['Question', 'Keyword', 'Topic', 'HAS_KEYWORD', 'HAS_TOPIC', 'BELONGS']) AS kind
    FROM (VALUES (1, 'trivia'), (2, 'wikipedia'), (3, 'stack_exchange'), (4, 'reddit'))
        AS loads(step, source)
),
questions AS (SELECT * FROM trusted_questions WHERE id IS NOT NULL),
keywords AS ({QUESTION_KEYWORDS}),
offered AS (
    SELECT source, 'Question' AS kind, [id] AS element FROM questions
    UNION SELECT source, 'Keyword', [keyword] FROM keywords
    UNION SELECT source, 'Topic', [topic] FROM questions WHERE topic IS NOT NULL
    UNION SELECT source, 'HAS_KEYWORD', [id, keyword] FROM keywords
    UNION SELECT source, 'HAS_TOPIC', [id, topic] FROM questions WHERE topic IS NOT NULL
    UNION SELECT source, 'BELONGS', [keyword, topic] FROM keywords WHERE topic IS NOT NULL
),
judged AS (
    SELECT step, kind, step = min(step) OVER (PARTITION BY kind, element) AS is_new
    FROM offered JOIN steps USING (source, kind)
)
SELECT step, source, kind, count(*) FILTER (is_new) AS created,
    count(*) FILTER (NOT is_new) AS matched,
    (sum(created) OVER (PARTITION BY kind ORDER BY step))::BIGINT AS total
FROM steps LEFT JOIN judged USING (step, kind) GROUP BY step, source, kind
"""

GRAPH_INTEGRITY_REPORT = f"""
WITH questions AS (SELECT * FROM trusted_questions WHERE id IS NOT NULL)
SELECT 'question_without_keyword' AS problem, id AS node_key
FROM questions ANTI JOIN ({QUESTION_KEYWORDS}) USING (id)
UNION SELECT 'question_without_topic', id FROM questions GROUP BY id HAVING count(topic) = 0
UNION SELECT 'keyword_without_question', keyword
FROM ({USER_KEYWORDS}) ANTI JOIN ({QUESTION_KEYWORDS}) USING (keyword)
UNION SELECT 'topic_without_question', topic FROM ({USER_TOPICS}) ANTI JOIN questions USING (topic)
UNION SELECT 'linked_user_unknown', user_id
FROM (SELECT unnest([user_a, user_b]) AS user_id FROM user_links)
ANTI JOIN user_interests USING (user_id)
"""

QUESTION_ID_COLLISIONS = f"""
SELECT id, row_count, sources, title_count, source AS winner_source, title AS winner_title
FROM (
    SELECT id, count(*) AS row_count, list_sort(list(DISTINCT source)) AS sources,
        count(DISTINCT title) AS title_count
    FROM trusted_questions GROUP BY id
)
JOIN ({LATEST_QUESTIONS}) USING (id)
WHERE len(sources) > 1 OR title_count > 1
"""

QUESTION_SIMILARITY = f"""
WITH questions AS ({LATEST_QUESTIONS})
SELECT node AS id_a, other AS id_b, a.title AS title_a, b.title AS title_b, similarity
FROM ({QUESTION_OVERLAPS}) JOIN questions AS a ON a.id = node JOIN questions AS b ON b.id = other
WHERE rank <= 10 AND node < other
"""

USER_SIMILARITY = f"""
WITH users AS ({USER_NAMES})
SELECT node AS user_a, other AS user_b, a.name AS name_a, b.name AS name_b, similarity
FROM ({ranked_overlaps_sql(USER_TOPICS, "user_id", "topic", 0.1)})
JOIN users AS a ON a.user_id = node JOIN users AS b ON b.user_id = other
WHERE rank <= 10 AND node < other
"""

KEYWORD_SIMILARITY = f"""
SELECT node AS keyword, rank, other AS other_keyword, shared, similarity
FROM ({ranked_overlaps_sql(QUESTION_KEYWORDS, "keyword", "id", 0.2)})
WHERE rank <= 10
"""

SIMILAR_USERS_UPSERT = """
SELECT least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b,
    arg_max(similarity, link_no) AS similarity, max(link_no) AS link_no, count(*) AS writes,
    list(similarity ORDER BY link_no DESC)[2] AS previous_similarity
FROM (SELECT DISTINCT * FROM user_links WHERE user_a <> user_b)
GROUP BY 1, 2
"""

USER_LINK_STRENGTH = f"""
SELECT user_id, count(*) AS degree, sum(similarity) AS strength,
    first(neighbour ORDER BY similarity DESC, neighbour) AS closest_user,
    max(similarity) AS closest_similarity
FROM ({LINK_ARCS}) GROUP BY user_id
"""

USER_LINK_COMPONENTS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({LINK_ARCS}),
labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT unnest([user_a, user_b]), unnest([user_a, user_b]) FROM user_links
    UNION ALL
    SELECT arcs.neighbour, min(changed.component_id)
    FROM labels AS changed
    JOIN arcs ON arcs.user_id = changed.user_id
    JOIN recurring.labels AS known ON known.user_id = arcs.neighbour
    WHERE changed.component_id < known.component_id
    GROUP BY arcs.neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

PARTITION_MODULARITY = f"""
WITH firsts AS (SELECT user_id, min(topic) AS topic FROM user_interests GROUP BY user_id),
arcs AS (
    SELECT arc.user_id, similarity, coalesce(own.topic, '(none)') AS group_name,
        coalesce(other.topic, '(none)') AS other_group
    FROM ({LINK_ARCS}) AS arc
    LEFT JOIN firsts AS own ON own.user_id = arc.user_id
    LEFT JOIN firsts AS other ON other.user_id = arc.neighbour
),
scored AS (
    SELECT group_name, count(DISTINCT user_id) AS members,
        sum(if(group_name = other_group, similarity / 2, 0)) AS inner_weight,
        sum(similarity) AS degree_sum,
        2 * inner_weight / sum(degree_sum) OVER () - (degree_sum / sum(degree_sum) OVER ()) ** 2
            AS contribution
    FROM arcs GROUP BY group_name
)
SELECT *, sum(contribution) OVER () AS modularity, count(*) OVER () AS group_count FROM scored
"""

GRAPH_USER_TOPIC_PATHS = f"""
SELECT user_id, name, NULL::VARCHAR AS community_id, topic
FROM ({USER_TOPICS}) JOIN ({USER_NAMES}) USING (user_id)
"""

GRAPH_BULK_EXPORT = f"""
SELECT 'nodes' AS element, label AS kind, count(*) AS row_count FROM ({GRAPH_LOAD_NODES}) GROUP BY 2
UNION ALL
SELECT 'edges', edge_type, count(*) FROM ({GRAPH_LOAD_EDGES}) GROUP BY 2
"""

SIMILAR_PAIRS_RANKED = f"""
WITH names AS ({USER_NAMES})
SELECT row_number() OVER (ORDER BY similarity DESC, user_a, user_b) AS rank,
    user_a, user_b, a.name AS name_a, b.name AS name_b, similarity
FROM ({LINK_EDGES})
LEFT JOIN names AS a ON a.user_id = user_a
LEFT JOIN names AS b ON b.user_id = user_b
"""
