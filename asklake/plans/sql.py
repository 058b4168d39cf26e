"""DuckDB SQL fragments shared by the ``sql`` modules of the subpackages."""

STOP_WORDS = "SELECT entry FROM lookup_lists WHERE list_name = 'stop_word'"

LATEST_QUESTIONS = """
SELECT * FROM trusted_questions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY list_position(['trivia', 'wikipedia', 'stack_exchange', 'reddit'], source) DESC,
        row_no DESC
) = 1
"""

QUESTION_KEYWORDS = """
SELECT DISTINCT id, source, topic, keyword
FROM (SELECT id, source, topic, unnest(keywords) AS keyword FROM trusted_questions)
WHERE id IS NOT NULL AND keyword IS NOT NULL
"""

USER_KEYWORDS = """
SELECT DISTINCT user_id, topic, keyword
FROM (SELECT user_id, topic, unnest(keywords) AS keyword FROM user_interests)
WHERE user_id IS NOT NULL AND keyword IS NOT NULL
"""

USER_TOPICS = """
SELECT DISTINCT user_id, topic FROM user_interests WHERE user_id IS NOT NULL AND topic IS NOT NULL
"""

USER_NAMES = """
SELECT user_id, min(name) AS name FROM user_interests WHERE user_id IS NOT NULL GROUP BY user_id
"""

LINK_EDGES = """
SELECT least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b,
    arg_max(similarity, link_no) AS similarity
FROM user_links
WHERE user_a <> user_b
GROUP BY 1, 2
"""


def clean_text_sql(text: str) -> str:
    """Build SQL that keeps only ASCII letters, digits and whitespace, and lowercases the result."""
    return rf"lower(regexp_replace({text}, '[^a-zA-Z0-9 \t-\r]', '', 'g'))"


def tokenize_sql(relation: str) -> str:
    """Build SQL that tokenizes ``doc, text`` into ``doc, place, word``, removing stop words."""
    return f"""
    SELECT doc, place, word
    FROM (
        SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc, regexp_extract_all(text, '[a-z0-9]+') AS words FROM {relation})
    )
    WHERE word NOT IN ({STOP_WORDS})
    """


def lookup_topic_sql(list_name: str, origin_col: str) -> str:
    """Build SQL that looks up the topic of a subreddit or site, defaulting to ``Other``."""
    return f"""coalesce((
        SELECT listed.topic FROM lookup_lists AS listed
        WHERE listed.list_name = '{list_name}' AND listed.entry = {origin_col}
    ), 'Other')"""


def epoch_to_timestamp_sql(seconds: str) -> str:
    """Build SQL that converts epoch seconds to a timestamp with microsecond precision."""
    whole_seconds = f"floor({seconds})::BIGINT"
    return f"make_timestamp({whole_seconds} * 1000000 + round(({seconds} - {whole_seconds}) * 1e6)::BIGINT)"
