"""Explicit schemas, which avoid an inference pass and keep schema drift from changing types."""

PROFILE_FLAGS = ("sports", "tech", "video")
FAVORITES = (
    "favorite_sport",
    "favorite_league",
    "favorite_athlete",
    "favorite_team",
    "favorite_brand",
    "favorite_movie",
    "favorite_genre",
    "favorite_actor",
    "favorite_director",
)
PROFILE_FIELDS = (*PROFILE_FLAGS, *FAVORITES, "tech_dummy_id")

POST_FIELDS = (
    "id string, author string, title string, selftext string, created_utc double, "
    "num_comments bigint, score bigint, upvote_ratio double"
)
POST_LISTINGS = f"map<string, array<struct<kind string, data struct<{POST_FIELDS}>>>>"

STACK_ITEM = (
    "struct<question_id bigint, title string, body string, owner struct<display_name string>, "
    "score bigint, answer_count bigint, creation_date bigint, tags array<string>>"
)
STACK_PAGES = (
    f"array<struct<items array<{STACK_ITEM}>, has_more boolean, backoff bigint>>"
)
STACK_RECORD = f"site string, collection_timestamp string, pages {STACK_PAGES}"

TRIVIA_RESPONSE = (
    "response_code int, results array<struct<type string, difficulty string, category string, "
    "question string, correct_answer string, incorrect_answers array<string>>>"
)

WIKI_PAGE = "title string, content string"
WIKI_ARTICLE = (
    "article_title string, category string, article_content string, "
    "qa_pairs array<struct<q string, a string>>"
)

TABLES = {
    "reddit_posts": f"listing_no bigint, subreddit string, {POST_FIELDS}",
    "landing_files": "name string, bucket string, landed_at timestamp_ntz, content string",
    "landing_notices": "message_id bigint, published_at timestamp_ntz, body string",
    "stack_snapshots": f"record_no bigint, file_name string, {STACK_RECORD}",
    "trivia_batches": f"batch_no bigint, {TRIVIA_RESPONSE}",
    "wiki_pages": f"page_no bigint, category string, {WIKI_PAGE}, reply string",
    "wiki_qa": f"entry_no bigint, {WIKI_ARTICLE}",
    "user_exports": (
        "row_no bigint, export_date date, doc_key struct<id bigint, name string>, "
        + ", ".join(f"{field} string" for field in PROFILE_FIELDS)
    ),
    "trusted_questions": (
        "row_no bigint, source string, original_topic string, topic string, id string, "
        "author string, title string, keywords array<string>, upvotes bigint, "
        "num_comments bigint, created_utc_ts timestamp_ntz, correct_answer string, "
        "incorrect_answers array<string>, body string"
    ),
    "user_interests": "user_id string, name string, topic string, keywords array<string>",
    "user_links": "link_no bigint, user_a string, user_b string, similarity double",
    "raw_documents": "name string, landed_at timestamp_ntz, content string",
    "model_faults": "fault_no bigint, title string, attempt int, error string",
    "lookup_lists": "list_name string, entry string, topic string",
}

TRUSTED_QUESTION = (
    "source string, subreddit string, topic string, id string, author string, title string, "
    "keywords array<string>, upvotes bigint, num_comments bigint, created_utc_ts timestamp_ntz, "
    "correct_answer string, incorrect_answers array<string>"
)
TRUSTED_QUESTION_WITH_HASHED_ID = TRUSTED_QUESTION.replace(" id string", " id bigint")
EXPLOITATION_QUESTION = (
    "source string, subreddit string, topic string, title string, keywords array<string>, "
    "upvotes bigint, num_comments bigint, created_utc_ts timestamp_ntz"
)
