"""DuckDB reference queries used by the tests to verify the Stack Exchange jobs."""

from asklake.plans.sql import lookup_topic_sql, epoch_to_timestamp_sql

SNAPSHOT_ITEMS = """
SELECT site, file_name, item.*,
    row_number() OVER (ORDER BY file_name, record_no, page_no, item_no) AS copy_no
FROM (
    SELECT site, file_name, record_no, page_no, unnest(page.items) AS item,
        generate_subscripts(page.items, 1) AS item_no
    FROM (
        SELECT site, file_name, record_no, unnest(pages) AS page,
            generate_subscripts(pages, 1) AS page_no
        FROM stack_snapshots
    )
)
"""

STACK_EXCHANGE_TO_TRUSTED = f"""
SELECT 'stack_exchange' AS source, site AS original_topic,
    {lookup_topic_sql("stack_exchange", "site")} AS topic, question_id AS id, owner.display_name AS author,
    title, tags AS keywords, score AS upvotes, answer_count AS num_comments,
    {epoch_to_timestamp_sql("creation_date")} AS created_utc_ts, body
FROM ({SNAPSHOT_ITEMS})
WHERE question_id IS NOT NULL AND title IS NOT NULL
QUALIFY copy_no = max(copy_no) OVER (PARTITION BY question_id)
"""

STACK_LATEST_PER_SITE = f"""
SELECT site, question_id, site || ':' || question_id AS id, title, score, answer_count, tags,
    file_name AS last_file, first_value(score) OVER history AS first_score,
    first_value(file_name) OVER history AS first_file, count(*) OVER history AS copies
FROM ({SNAPSHOT_ITEMS})
WHERE question_id IS NOT NULL AND title IS NOT NULL
WINDOW history AS (PARTITION BY site, question_id ORDER BY copy_no)
QUALIFY lead(copy_no) OVER history IS NULL
"""

STACK_COLLECTION_SUMMARY = r"""
SELECT *, count(*) OVER file AS file_sites, (sum(item_count) OVER file)::BIGINT AS file_items
FROM (
    SELECT record_no, file_name, site,
        try_strptime(regexp_extract(file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S') AS snapshot_at,
        coalesce(len(pages), 0)::INT AS page_count,
        coalesce(list_sum([len(page.items) FOR page IN pages]), 0)::BIGINT AS item_count,
        coalesce(pages[-1].has_more, false) AS has_more
    FROM stack_snapshots
)
WINDOW file AS (PARTITION BY file_name)
"""

STACK_TOP_QUESTIONS = f"""
WITH newest AS (
    SELECT * FROM ({SNAPSHOT_ITEMS}) WHERE question_id IS NOT NULL
    QUALIFY copy_no = max(copy_no) OVER (PARTITION BY site, question_id)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY site) AS questions,
        row_number() OVER (PARTITION BY site ORDER BY score DESC NULLS LAST, question_id) AS rank
    FROM newest
)
SELECT site, rank::INT AS rank, ((rank + 99) // 100)::INT AS page,
    questions > page * 100 AS has_more, question_id, title, score
FROM ranked WHERE rank <= 2500
"""
