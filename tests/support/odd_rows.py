"""Edge-case rows for every input table. All are synthetic, including passwords and malformed text.

Their row numbers start far above those of the generated tables, so both can share a data directory.
"""

import base64
import json
from datetime import date, datetime

DAILY_PREFIX = "reddit/daily_top_posts/"
PUBLIC_HEADER = (
    "sports?,tech?,video?,username,favorite_sport,favorite_league,favorite_athlete,favorite_team,"
    "favorite_brand,favorite_movie,favorite_genre,favorite_actor,favorite_director,tech_dummy_id"
)
FIXED_TIMESTAMP = datetime(2025, 5, 1, 12)

# These characters sort in opposite orders by code point and by UTF-16 code unit.
ASTRAL = "\N{GRINNING FACE}"
FULL_WIDTH = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"


def add_row_numbers(column: str, rows: list[dict], start: int = 10**9) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, start)]


def make_post(post_id: str | None, **fields) -> dict:
    return {
        "subreddit": "odd",
        "id": post_id,
        "author": "ann",
        "title": "Plain title",
        **fields,
    }


def child(post_id: str | None, **fields) -> dict:
    return {"kind": "t3", "data": make_post(post_id, **fields)}


def make_landing_file(name: str, content: str | dict) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "name": name,
        "bucket": "landing",
        "landed_at": FIXED_TIMESTAMP,
        "content": text,
    }


def encode_payload(payload: bytes | dict) -> str:
    payload_bytes = (
        payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    )
    return base64.b64encode(payload_bytes).decode()


def notice(body: str | dict | None) -> dict:
    return {
        "published_at": FIXED_TIMESTAMP,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_notification(name: str, bucket: str = "landing") -> dict:
    return {"message": {"data": encode_payload({"bucket": bucket, "name": name})}}


def make_export(
    day: int, key_id: int | None, name: str | None = None, **fields
) -> dict:
    return {
        "export_date": date(2025, 6, day),
        "doc_key": {"id": key_id, "name": name},
        **fields,
    }


def question(question_id: str | None, keywords: list | None, **fields) -> dict:
    return {
        "source": "reddit",
        "id": question_id,
        "topic": "Odd",
        "keywords": keywords,
        **fields,
    }


def make_interest(
    user_id: str | None, topic: str | None, keywords: list | None, **fields
) -> dict:
    return {"user_id": user_id, "topic": topic, "keywords": keywords, **fields}


def make_link(user_a: str, user_b: str, similarity: float = 0.5) -> dict:
    return {"user_a": user_a, "user_b": user_b, "similarity": similarity}


def make_page(
    title: str, reply: str | None, category: str = "film", content: str = "Some text"
) -> dict:
    return {"title": title, "reply": reply, "category": category, "content": content}


def _make_article(
    title: str, content: str | None, qa_pairs: list | None, category: str = "film"
) -> dict:
    fields = {"article_title": title, "article_content": content, "qa_pairs": qa_pairs}
    return {"category": category, **fields}


def _make_snapshot(timestamp: str, site: str, pages: list | None) -> dict:
    file_name = f"stack_exchange/stackexchange_raw_{timestamp}.json"
    return {"file_name": file_name, "site": site, "pages": pages}


def _make_stack_item(
    question_id: int | None, title: str | None, score: int | None = None, **fields
) -> dict:
    return {"question_id": question_id, "title": title, "score": score, **fields}


def _make_trivia_result(
    question_text: str | None, answer: str | None = "yes", **fields
) -> dict:
    return {"question": question_text, "correct_answer": answer, **fields}


def _duplicate_first_row(rows: list[dict]) -> list[dict]:
    return [*rows, rows[0], rows[0]]


_SINGLE_POST_JSON = json.dumps({"odd": [child("d1", selftext="purple walrus tango")]})

_POSTS = [
    make_post(
        "o1",
        selftext="Purple walrus tango, 12345 one thing",
        score=3,
        created_utc=86_399.75,
    ),
    make_post(
        "o1",
        author=None,
        selftext="An incomplete later copy",
        score=9,
        created_utc=86_400.0,
    ),
    make_post(
        "o2",
        selftext="PURPLE the\twalrus\n\x0b\x0ctango 12345 one thing",
        created_utc=0.0,
    ),
    make_post("o3", selftext="?! é", title="purple walrus tango 12345 one thing"),
    make_post(
        "o4",
        selftext=" ",
        title="purple walrus",
        score=-4,
        created_utc=4_102_444_799.000001,
    ),
    make_post(
        "o5", selftext="Café don't_ \N{KELVIN SIGN}elvin İ a\xa0b\x1cc", subreddit="ODD"
    ),
    make_post(
        "o6",
        selftext="filler " * 6_000 + "purple walrus tango",
        created_utc=1_741_510_800.5,
    ),
    make_post("", author="", title="", subreddit="", score=0, created_utc=5.0),
    make_post(ASTRAL, score=3, created_utc=86_399.0),
    make_post(FULL_WIDTH, score=3, created_utc=86_399.0),
    make_post(None, score=99),
    make_post("o7", title=None, score=2**62, created_utc=1.0),
]

_FILES = [
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/mixed.json",
        {
            "odd": [
                child("d1", score=1, created_utc=1.25),
                {},
                None,
                {"data": None},
                child("d1"),
            ],
            "a.b `c`": [
                child("q1", score=None, title=f'Tab\t"quote" \\ {ASTRAL}\nline')
            ],
            "": [child("d2", author=None, extra={"nested": [1]}, created_utc=7)],
            "ODD": [],
            "nothing": None,
        },
    ),
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/padded.json", f" \n{_SINGLE_POST_JSON}\r\n"
    ),
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/trailing.json", _SINGLE_POST_JSON + " x"
    ),
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/doubled.json", _SINGLE_POST_JSON + _SINGLE_POST_JSON
    ),
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/closed_twice.json", _SINGLE_POST_JSON + "}"
    ),
    make_landing_file(f"{DAILY_PREFIX}2025-06-01/cut.json", _SINGLE_POST_JSON[:-1]),
    make_landing_file(
        f"{DAILY_PREFIX}2025-06-01/quotes.json", _SINGLE_POST_JSON.replace('"', "'")
    ),
    make_landing_file(f"{DAILY_PREFIX}2025-06-01/blank.json", ""),
    make_landing_file(f"{DAILY_PREFIX}2025-06-01/no_keys.json", "{}"),
    make_landing_file(f"{DAILY_PREFIX}2025-06-01/upper.JSON", _SINGLE_POST_JSON),
    make_landing_file(f"{DAILY_PREFIX}2025-06-01/twice.json.json", _SINGLE_POST_JSON),
    make_landing_file(f"{DAILY_PREFIX}2025-02-30/no_such_day.json", _SINGLE_POST_JSON),
    make_landing_file(
        f"{DAILY_PREFIX}undated é=%: {'x' * 300}.json", _SINGLE_POST_JSON
    ),
    make_landing_file(
        "users/names/odd.csv",
        'firstName,lastName\r\n ÅSA ,"O""Neil, Jr"\r\n,#Lee\r\nA\\,',
    ),
    make_landing_file("users/names/header_only.csv", "firstName,lastName\n"),
    make_landing_file("users/names/notes.txt", "firstName,lastName\nNot,Read\n"),
    make_landing_file(
        "users/auth/odd.csv",
        'id,email,password\n007,A@mail.invalid,old\n7,,\n,x@mail.invalid,pw\n007,b,"p,""ä"""\n'
        '#8,"", pw \n',
    ),
    make_landing_file(
        "users/public/odd.csv",
        f"{PUBLIC_HEADER}\nTrue,,None,Odd,a,b,c,d,e,f,g,h,i,1\n"
        "True,True,True,,a,b,c,d,e,f,g,h,i,2\n"
        'False,False,False,odd,,None,"x, y",d,e,f,g,h,i,\nFalse,True,,Odd,,,,,,,,,,07\n',
    ),
]

_MIXED_FILE_NOTIFICATION = make_notification(_FILES[0]["name"])
_NOTIFICATION_BODIES = [
    *(make_notification(file["name"]) for file in _FILES),
    {"data": _MIXED_FILE_NOTIFICATION},
    {"message": None, "data": _MIXED_FILE_NOTIFICATION},
    {"message": {}, "data": _MIXED_FILE_NOTIFICATION},
    {"message": "text", "data": _MIXED_FILE_NOTIFICATION},
    {"data": {"data": _MIXED_FILE_NOTIFICATION}},
    {"data": "text"},
    {"message": {"data": 1234}},
    {"message": {"data": ""}},
    {"message": {"data": "*not base64*"}},
    {"message": {"data": encode_payload(b'{"bucket": "\xff", "name": "x"}')}},
    {"message": {"data": encode_payload(b'{"bucket": "b", "name": "x"} tail')}},
    {"message": {"data": encode_payload(b'[{"bucket": "b", "name": "x"}]')}},
    {"message": {"data": encode_payload({"bucket": "landing", "name": None})}},
    make_notification(f"{DAILY_PREFIX}2025-06-01/never_landed.json"),
    make_notification(_FILES[0]["name"], bucket="elsewhere"),
    json.dumps([_MIXED_FILE_NOTIFICATION]),
    json.dumps(_MIXED_FILE_NOTIFICATION) + " tail",
    json.dumps(_MIXED_FILE_NOTIFICATION)[:-1],
    "null",
    "",
    None,
]

_SNAPSHOTS = [
    _make_snapshot(
        "20250601_000000",
        "odd",
        [
            {
                "items": [
                    _make_stack_item(1, "a", None),
                    _make_stack_item(1, "b", 2, tags=["x", None, "x"]),
                    None,
                ]
            },
            None,
            {"items": None, "has_more": False},
            {
                "items": [
                    _make_stack_item(2, "c", -1, owner={}),
                    _make_stack_item(2, None, 8),
                ],
                "has_more": True,
            },
        ],
    ),
    _make_snapshot(
        "20250601_000000",
        "ODD",
        [{"items": [_make_stack_item(1, "d", 5, creation_date=0)]}, None],
    ),
    _make_snapshot(
        "20240101_000000",
        "odd",
        [{"items": [_make_stack_item(2, "old", 7), _make_stack_item(None, "e")]}],
    ),
    _make_snapshot("20250230_000000", "odd", []),
    _make_snapshot("20250601_250000", "odd", None),
]

_HTML_ESCAPED_TEXT = "Who&#039;s &quot;red fox&quot; &amp;quot; &nope; R&D?"
_TRIVIA_RESULTS = [
    _make_trivia_result(_HTML_ESCAPED_TEXT, incorrect_answers=["&lt;", None]),
    _make_trivia_result(_HTML_ESCAPED_TEXT, "later"),
    _make_trivia_result(
        "&#x1F600; &Eacute;&eacute; &#150; &#0; &#99999999999; &copy",
        category="A &amp; B",
    ),
    _make_trivia_result("No answer here", None, incorrect_answers=[]),
    _make_trivia_result("echo echo echo"),
    _make_trivia_result(""),
    _make_trivia_result(None),
    None,
]

_PAGES = [
    make_page("Twin", "Q1: a?\nA1: b", "tech", "later category"),
    make_page(
        "Twin",
        "Q1: c?\r\n\xa0A1: d: e\N{EM SPACE}\r\nA2: spare",
        "sport",
        ASTRAL * 3_100,
    ),
    make_page("twin", "A0: early\nQ1: f?\nchatter\nAnswer:\nQ2: g?\nA2: h", content=""),
    make_page("Empty question", "Q1:\nA1: i"),
    make_page("Unanswered", "Q1: j?\nQ2: k?\nA2: l"),
    make_page("Bold", "**Q1:** m?\nq1: n?\nQ without colon"),
    make_page("Blank", ""),
    make_page(
        '100% {odd} "\\1" $2',
        None,
        content='Quote " and\nbreak %s {0} \N{LINE SEPARATOR} end',
    ),
    make_page("Tried", "Q1: o?\nA1: p", content=""),
    make_page(
        "Tried",
        "Q1: q?\nA1: r",
        "tech",
        "red fox jumps over red dog and the fox sleeps",
    ),
]

_ARTICLES = [
    _make_article(
        "Tried",
        "old...",
        [{"q": "Red fox jumps?", "a": None}, {"q": None, "a": "x"}, None],
    ),
    _make_article("Tried", "old…", [], "sport"),
    _make_article("Tried", "old... ", [{"q": "Red fox jumps?", "a": "again"}]),
    _make_article("Tried", None, None),
    _make_article("No such page", "old...", [{"q": "", "a": ""}]),
]

_EXPORTS = [
    make_export(
        1, 900_001, "first", favorite_sport="Golf", tech_dummy_id="31", sports="True"
    ),
    make_export(
        3, 900_001, "renamed", favorite_sport="None", tech_dummy_id="07", sports="True"
    ),
    make_export(3, 900_001, None, favorite_sport="", favorite_team="X", sports="True"),
    make_export(2, None, "900001", favorite_sport="Polo"),
    make_export(1, None, "", favorite_team="X", tech_dummy_id=" 3", sports="True"),
    make_export(3, None, ASTRAL, favorite_team="x", tech_dummy_id="19", sports="true"),
    make_export(2, None, None),
    {"export_date": date(2025, 6, 9), "doc_key": None},
]

_QUESTIONS = [
    question(
        "q1",
        ["red", "red", None, ""],
        title="first",
        upvotes=5,
        created_utc_ts=FIXED_TIMESTAMP,
    ),
    question(
        "q1",
        ["blue"],
        source="trivia",
        title="loses to the forum",
        topic=None,
        upvotes=9,
    ),
    question("q2", ["red", "Red", "blue"], source="stack_exchange", title="kept"),
    question(
        "q2", [], source="stack_exchange", title=None, topic="", original_topic=""
    ),
    question(ASTRAL, ["red", ""], upvotes=-(2**63), title=""),
    question(FULL_WIDTH, ["red", ""], upvotes=-(2**63), title="?"),
    question("", ["1:a", "red"], topic=None),
    question("q3", [None], topic=None),
    question("q4", None, topic=""),
    question(
        "wide", ["red", "blue", *(f"word{n}" for n in range(80))], source="wikipedia"
    ),
    question(None, ["only without id"], topic="Only without id"),
]

_INTERESTS = [
    make_interest("900001", "Odd", ["red", "blue", "", None, "red", "word7"], name="b"),
    make_interest("900001", None, ["1:a"], name="a"),
    make_interest("", "Odd", ["red", "blue", "", "word7", "1:a"]),
    make_interest("", "", None),
    make_interest(ASTRAL, "Odd", ["red", "unknown"]),
    make_interest(FULL_WIDTH, "Odd", []),
    make_interest("no topics", None, None),
    make_interest(None, "Only without user", ["red"]),
]

_LINKS = [
    make_link("900001", "", 0.2),
    make_link("", "900001", 0.9),
    make_link(ASTRAL, "900001", 0.9),
    make_link(FULL_WIDTH, ASTRAL),
    make_link("no topics", "stranger"),
    make_link("alone", "alone"),
    *(make_link(f"chain{n}", f"chain{n + 1}") for n in range(40)),
]

EDGE_CASE_ROWS = {
    "reddit_posts": _duplicate_first_row(add_row_numbers("listing_no", _POSTS)),
    "landing_files": _FILES,
    "landing_notices": _duplicate_first_row(
        add_row_numbers("message_id", [*map(notice, _NOTIFICATION_BODIES)])
    ),
    "stack_snapshots": add_row_numbers("record_no", _SNAPSHOTS),
    "trivia_batches": add_row_numbers(
        "batch_no",
        [{"response_code": 0, "results": _TRIVIA_RESULTS}, {"response_code": 5}],
    ),
    "wiki_pages": add_row_numbers("page_no", _PAGES),
    "wiki_qa": add_row_numbers("entry_no", _ARTICLES),
    "user_exports": _duplicate_first_row(add_row_numbers("row_no", _EXPORTS)),
    "trusted_questions": add_row_numbers("row_no", _QUESTIONS),
    "user_interests": _duplicate_first_row(_INTERESTS),
    "user_links": _duplicate_first_row(add_row_numbers("link_no", _LINKS)),
    "lookup_lists": [
        {"list_name": "reddit", "entry": "odd", "topic": "Odd"},
        {"list_name": "reddit", "entry": "", "topic": None},
        {"list_name": "stack_exchange", "entry": "odd", "topic": ""},
    ],
}
