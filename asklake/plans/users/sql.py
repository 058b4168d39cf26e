"""DuckDB reference queries that the tests use to verify the user jobs."""

from asklake.plans.sql import USER_TOPICS
from asklake.sources.schemas import PROFILE_FIELDS


def _parse_csv_sql(folder: str) -> str:
    """Build SQL that parses a folder's CSV data rows into ``name, line_no, fields``."""
    return rf"""
    SELECT name, line_no, [
        if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])
        FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')
    ] AS fields
    FROM (
        SELECT name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT name, regexp_split_to_array(content, '\r?\n') AS lines FROM landing_files)
        WHERE name LIKE '{folder}/%.csv'
    )
    WHERE line_no > 1 AND line <> ''
    """


def _padded_salt_sql(pad: int) -> str:
    block = bytes(byte ^ pad for byte in b"demo-salt".ljust(64, b"\0"))
    return f"unhex('{block.hex()}')"


_FIELDS = ", ".join(PROFILE_FIELDS)

EXPORTED_DOCUMENTS = """
SELECT *, coalesce(doc_key.id::VARCHAR, doc_key.name) AS user_id, doc_key.name AS name
FROM user_exports
"""

USERS_LATEST_EXPORT = f"""
SELECT user_id, name, export_date, min(export_date) OVER (PARTITION BY user_id) AS first_export,
    {_FIELDS}
FROM ({EXPORTED_DOCUMENTS}) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY export_date DESC, row_no DESC) = 1
"""

CHOSEN_FAVORITES = f"""
SELECT user_id, field, value
FROM ({USERS_LATEST_EXPORT}) UNPIVOT (value FOR field IN (COLUMNS('^favorite_')))
WHERE value NOT IN ('', 'None')
"""

KEYWORD_POOLS = """
SELECT DISTINCT topic, keyword
FROM (SELECT topic, unnest(keywords) AS keyword FROM trusted_questions)
WHERE topic IS NOT NULL AND keyword IS NOT NULL
"""

USERS_DAILY_EXPORT = f"""
WITH documents AS (SELECT DISTINCT row_no, export_date, user_id FROM ({EXPORTED_DOCUMENTS})),
days AS (
    SELECT export_date, count(*) AS documents, count(*) - count(user_id) AS keyless,
        list_distinct(list(user_id)) AS present,
        coalesce(lag(list_distinct(list(user_id))) OVER (ORDER BY export_date), []) AS earlier
    FROM documents GROUP BY export_date
)
SELECT export_date, documents, keyless, len(present) AS users,
    len(present) - len(list_intersect(present, earlier)) AS appeared,
    len(earlier) - len(list_intersect(present, earlier)) AS vanished
FROM days
"""

USER_EXPORT_CHANGES = f"""
WITH daily AS (
    SELECT user_id, export_date, name, {_FIELDS} FROM ({EXPORTED_DOCUMENTS})
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, export_date ORDER BY row_no DESC) = 1
)
SELECT user_id, export_date, field, lag(export_date) OVER history AS previous_date,
    lag(value) OVER history AS old_value, value AS new_value
FROM daily UNPIVOT INCLUDE NULLS (value FOR field IN (name, {_FIELDS}))
WINDOW history AS (PARTITION BY user_id, field ORDER BY export_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

USER_TECH_FLAGS = f"""
SELECT user_id, tech_dummy_id, bits IS NULL AS orphan, bits & 16 > 0 AS big_data,
    bits & 8 > 0 AS ai, bits & 4 > 0 AS phones, bits & 2 > 0 AS computers,
    bits & 1 > 0 AS video_consoles
FROM ({USERS_LATEST_EXPORT}) LEFT JOIN range(32) AS flags(bits) ON tech_dummy_id = bits::VARCHAR
"""

USER_TOPICS_PER_USER = f"""
SELECT user_id, generate_subscripts(drawn, 1)::INT AS draw_no, unnest(drawn)[2] AS topic
FROM (
    SELECT user_id,
        list_sort([[md5(user_id || ':' || topic), topic] FOR topic IN topics])[:10] AS drawn
    FROM (
        SELECT user_id, (SELECT list(DISTINCT topic) FROM ({KEYWORD_POOLS})) AS topics
        FROM ({USERS_LATEST_EXPORT})
    )
)
"""

USER_KEYWORD_REFRESH = f"""
SELECT user_id, topic, len(keywords)::INT AS keyword_count, keywords
FROM (
    SELECT user_id, topic,
        list_sort(arg_min(keyword, md5(user_id || ':' || keyword), 500)) AS keywords
    FROM ({USER_TOPICS}) JOIN ({KEYWORD_POOLS}) USING (topic)
    GROUP BY user_id, topic
)
"""

USER_INTEREST_PROFILES = """
SELECT user_id, min(name) AS name, count(DISTINCT name) AS name_count,
    list_sort(list_distinct(list(topic))) AS topics,
    list_sort(list_distinct(flatten(list(coalesce(keywords, []))))) AS keywords
FROM user_interests WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACCOUNTS_FROM_NAMES = f"""
WITH lines AS ({_parse_csv_sql("users/names")})
SELECT row_number() OVER (ORDER BY name, given.line_no, family.line_no) - 1 AS id,
    nullif(given.fields[1], '') AS first_name, nullif(family.fields[2], '') AS last_name,
    lower(first_name) || lower(last_name) AS username, username || '@mail.invalid' AS email
FROM lines AS given JOIN lines AS family USING (name)
"""

AUTH_IMPORT_RECORDS = f"""
SELECT fields[1] AS uid, nullif(fields[2], '') AS email, 'demo-salt' AS password_salt,
    sha256(
        {_padded_salt_sql(0x5C)} || unhex(sha256({_padded_salt_sql(0x36)} || encode(nullif(fields[3], ''))))
    ) AS password_hash
FROM ({_parse_csv_sql("users/auth")}) WHERE fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY name DESC, line_no DESC) = 1
"""

USER_DOCUMENTS_LOAD = f"""
WITH lines AS (
    SELECT fields, fields[4] AS username, row_number() OVER (ORDER BY name, line_no) - 1 AS number
    FROM ({_parse_csv_sql("users/public")}) WHERE fields[4] <> ''
)
SELECT username, number // 499 AS batch_no, fields[1] AS sports, fields[2] AS tech,
    fields[3] AS video, fields[5:13] AS favorites, fields[14] AS tech_dummy_id,
    count(*) OVER (PARTITION BY username) AS writes
FROM lines QUALIFY number = max(number) OVER (PARTITION BY username)
"""

ACCOUNT_DOCUMENTS_LOAD = f"""
SELECT id::VARCHAR AS id, first_name, last_name, username FROM ({ACCOUNTS_FROM_NAMES})
"""
