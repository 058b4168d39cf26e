"""DuckDB reference queries that the tests use to verify the Wikipedia jobs."""

from asklake.plans.sql import clean_text_sql, tokenize_sql


def textrank_keywords_sql(texts: str) -> str:
    """Build SQL for the top TextRank ``doc, rank, keyword, score`` rows from ``doc, text``."""
    return f"""
    WITH RECURSIVE adjacent AS (
        SELECT doc, word, lead(word) OVER (PARTITION BY doc ORDER BY place) AS neighbour
        FROM ({tokenize_sql(texts)})
        QUALIFY word <> neighbour
    ),
    links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc, word) AS degree
        FROM (SELECT * FROM adjacent UNION SELECT doc, neighbour, word FROM adjacent)
    ),
    scores AS (
        SELECT DISTINCT 0 AS iteration, doc, word, 1::DOUBLE AS score FROM links
        UNION ALL
        SELECT iteration + 1, doc, neighbour, 0.15 + 0.85 * sum(score / degree)
        FROM scores JOIN links USING (doc, word)
        WHERE iteration < 20
        GROUP BY iteration, doc, neighbour
    )
    SELECT doc,
        row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word)::INT AS rank,
        word AS keyword, score
    FROM scores WHERE iteration = 20
    QUALIFY rank <= 3
    """


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


DEDUPLICATED_PAGES = """
SELECT * FROM wiki_pages
QUALIFY row_number() OVER (PARTITION BY title ORDER BY category, page_no) = 1
"""

PAGES_WITH_ATTEMPTED_FLAG = """
SELECT *, title IN (SELECT article_title FROM wiki_qa) AS tried FROM wiki_pages
"""

PARSED_REPLIES = f"""
WITH lines AS (
    SELECT page_no, line_no, {_trim_sql("line")} AS line
    FROM (
        SELECT page_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT page_no, string_split(reply, chr(10)) AS lines FROM wiki_pages)
    )
),
marked AS (
    SELECT page_no, line_no, line[1] AS mark,
        {_trim_sql("substr(line, strpos(line, ':') + 1)")} AS text,
        count(*) FILTER (line[1] = 'Q') OVER (PARTITION BY page_no ORDER BY line_no) AS question_no
    FROM lines WHERE line[1] IN ('Q', 'A') AND contains(line, ':')
),
pairs AS (
    SELECT page_no, question_no, min(text) FILTER (mark = 'Q') AS q,
        CASE WHEN q <> '' THEN arg_min(text, line_no) FILTER (mark = 'A') END AS a
    FROM marked WHERE question_no > 0 GROUP BY page_no, question_no
)
SELECT page_no, count(q)::INT AS questions, count(a)::INT AS answers,
    CASE WHEN count(reply) = 0 THEN 'no_reply' WHEN questions = 0 THEN 'no_questions'
        WHEN questions <> answers THEN 'mismatch' ELSE 'ok' END AS outcome,
    list(struct_pack(q, a) ORDER BY question_no) AS qa_pairs
FROM wiki_pages LEFT JOIN pairs USING (page_no) GROUP BY page_no
"""

WIKI_REPLY_AUDIT = f"""
SELECT page_no, category, questions, answers, outcome
FROM wiki_pages JOIN ({PARSED_REPLIES}) USING (page_no)
"""

WIKI_QA_GENERATION = f"""
SELECT title AS article_title, category, if(outcome = 'ok', 'ok', 'failed') AS status,
    CASE WHEN outcome = 'ok' THEN left(content, 500) || '...' END AS article_content,
    CASE WHEN outcome = 'ok' THEN qa_pairs END AS qa_pairs
FROM ({DEDUPLICATED_PAGES}) JOIN ({PARSED_REPLIES}) USING (page_no)
WHERE title NOT IN (SELECT article_title FROM wiki_qa)
"""

WIKI_RESTORE_CONTENT = f"""
SELECT entry_no, article_title, category,
    if(restored, content, article_content) AS article_content, qa_pairs, restored
FROM (
    SELECT wiki_qa.*, content,
        coalesce(ends_with(article_content, '...') AND title IS NOT NULL, false) AS restored
    FROM wiki_qa LEFT JOIN ({DEDUPLICATED_PAGES}) ON title = article_title
)
"""

WIKI_PAGES_LANDING = """
SELECT category, count(*) AS page_count, count(DISTINCT title) AS title_count,
    count(*) FILTER (content = '') AS empty_pages, sum(length(content))::BIGINT AS content_chars,
    true AS second_write_refused
FROM wiki_pages GROUP BY category
"""

WIKI_DUPLICATE_TITLES = """
SELECT title, count(*) AS copies, list_sort(list(DISTINCT category)) AS categories,
    count(DISTINCT content) AS content_versions,
    first(page_no ORDER BY category, page_no) AS first_page_no,
    (SELECT count(*) - count(DISTINCT title) FROM wiki_pages) AS surplus_total
FROM wiki_pages GROUP BY title HAVING count(*) > 1
"""

WIKI_QUOTA_SAMPLE = f"""
WITH pages AS ({PAGES_WITH_ATTEMPTED_FLAG}),
standing AS (
    SELECT category, (count(*) + 1) // 2 AS quota, count(DISTINCT title) FILTER (tried) AS done
    FROM pages GROUP BY category
)
SELECT page_no, category, title,
    row_number() OVER (PARTITION BY category ORDER BY md5(title), page_no) AS draw_no, quota, done
FROM pages JOIN standing USING (category) WHERE NOT tried
QUALIFY draw_no <= quota - done
"""

WIKI_GENERATION_PROGRESS = f"""
WITH supply AS (
    SELECT category, count(*) AS page_count, count(DISTINCT title) FILTER (tried) AS tried_titles,
        count(*) FILTER (NOT tried) AS pending_pages
    FROM ({PAGES_WITH_ATTEMPTED_FLAG}) GROUP BY category
),
harvest AS (
    SELECT category, count(qa_pairs) AS articles, count(*) - count(qa_pairs) AS failed,
        sum(len(qa_pairs)) AS pair_count
    FROM wiki_qa GROUP BY category
),
figures AS (SELECT * FROM supply FULL JOIN harvest USING (category))
SELECT category, coalesce(COLUMNS(* EXCLUDE category), 0)::BIGINT FROM figures
UNION ALL
SELECT 'TOTAL', coalesce(sum(COLUMNS(* EXCLUDE category)), 0)::BIGINT FROM figures
"""

WIKI_TEXTRANK_KEYWORDS = f"""
WITH pages AS (SELECT page_no AS doc, {clean_text_sql("content")} AS text FROM wiki_pages)
SELECT doc AS page_no, rank, keyword, score FROM ({textrank_keywords_sql("pages")})
"""

TRUSTED_WIKIPEDIA_WITHOUT_IDS = f"""
WITH questions AS (
    SELECT category, pair.q AS doc, pair.a, {clean_text_sql("pair.q")} AS text
    FROM (SELECT category, unnest(qa_pairs) AS pair FROM wiki_qa)
),
keyword_lists AS (
    SELECT doc, list(keyword ORDER BY rank) AS keywords
    FROM ({textrank_keywords_sql("(SELECT DISTINCT doc, text FROM questions)")}) GROUP BY doc
)
SELECT 'wikipedia' AS source, category AS topic, doc AS title,
    coalesce(keywords, []) AS keywords, a AS correct_answer
FROM questions LEFT JOIN keyword_lists USING (doc)
"""

WIKI_CHECKPOINT_MERGE = r"""
WITH files AS (
    SELECT name, from_json(if(json_valid(content), content, NULL), '{
        "processed_data": ["VARCHAR"],
        "qa_pairs": [{
            "article_title": "VARCHAR", "category": "VARCHAR", "article_content": "VARCHAR",
            "qa_pairs": [{"q": "VARCHAR", "a": "VARCHAR"}]
        }]
    }') AS run
    FROM raw_documents
    WHERE regexp_full_match(name, 'generated/[^/]*/qa_generation_checkpoint\.json')
),
entries AS (
    SELECT * RENAME (entry_no AS place), 0 AS list_no FROM wiki_qa
    UNION ALL BY NAME
    SELECT name AS file_name, 0 AS list_no, generate_subscripts(run.qa_pairs, 1) AS place,
        unnest(run.qa_pairs, max_depth := 2)
    FROM files
    UNION ALL BY NAME
    SELECT name AS file_name, 1 AS list_no, unnest(run.processed_data) AS article_title FROM files
)
SELECT article_title, if(qa_pairs IS NULL, 'failed', 'ok') AS status,
    coalesce(
        category, (SELECT min(page.category) FROM wiki_pages AS page WHERE title = article_title)
    ) AS category,
    article_content, qa_pairs, file_name
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY article_title ORDER BY qa_pairs IS NULL, file_name NULLS FIRST, list_no, place
) = 1
"""
