import uuid
from pathlib import Path
from asklake.plans.users import accounts, sql
from asklake.plans.users.interests import user_topic_keywords
from asklake.sources.store import Lake
from tests.support.odd_rows import (
    PUBLIC_HEADER,
    make_export,
    make_landing_file,
    add_row_numbers,
    question,
)
from tests.support.tables import (
    add_rows,
    assert_same_rows,
    read_csv_rows,
    read_json_lines,
    run_duckdb_query,
    report,
    collect_rows,
    read_table_rows,
)


def test_private_and_auth_exports_contain_the_same_accounts(
    spark, data_dir, output_dir
):
    account_rows = collect_rows(
        accounts.accounts_from_names(spark, data_dir, output_dir)
    )
    export_columns = {
        "private_users": ["id", "first_name", "last_name", "username"],
        "auth_users": ["id", "email"],
    }
    for name, columns in export_columns.items():
        expected = [
            {c: "" if row[c] is None else str(row[c]) for c in columns}
            for row in account_rows
        ]
        assert_same_rows(read_csv_rows(Path(output_dir, "csv", name)), expected)


def test_synthetic_profiles_are_consistent_and_reproducible(
    spark, data_dir, output_dir
):
    profiles = collect_rows(
        accounts.public_profiles_generate(spark, data_dir, output_dir)
    )
    exports = read_table_rows(data_dir, "user_exports")
    assert len(profiles) == len(run_duckdb_query(data_dir, sql.ACCOUNTS_FROM_NAMES))
    assert {profile["tech_dummy_id"] for profile in profiles} <= set(range(32))
    for favorite, flag in accounts.FAVORITE_TO_FLAG.items():
        favorite_values = [profile[favorite] for profile in profiles if profile[flag]]
        assert set(favorite_values) <= {row[favorite] for row in exports} - {
            None,
            "",
            "None",
        }
        assert 0.35 < len(favorite_values) / len(profiles) < 0.65
        assert {profile[favorite] for profile in profiles if not profile[flag]} == {
            "None"
        }
    assert (
        ",".join(read_csv_rows(Path(output_dir, "csv", "public_users"))[0])
        == PUBLIC_HEADER
    )
    assert_same_rows(accounts.public_profiles_generate(spark, data_dir), profiles)


def test_plaintext_passwords_are_not_stored(spark, inbox, output_dir):
    # These are dummy credentials for the test.
    csv_text = "id,email,password\n1,a@mail.invalid,Zq7-made-up\n,b,Zq7-made-up\n1,c,Zq7-made-up\n"
    data_dir = add_rows(
        inbox, landing_files=[make_landing_file("users/auth/a.csv", csv_text)]
    )
    accounts.auth_import_records(spark, data_dir, output_dir)
    output_files = [path for path in Path(output_dir).rglob("*") if path.is_file()]
    assert not any(b"Zq7" in path.read_bytes() for path in output_files)
    expected_metrics = {
        "imported": 1,
        "dropped_without_id": 1,
        "dropped_as_superseded": 1,
    }
    assert report(output_dir, "auth_import_records") == expected_metrics


def test_documents_are_written_in_bounded_batches(spark, inbox, output_dir, tmp_path):
    lines = [PUBLIC_HEADER, *(f",,,user{n % 1_100},,,,,,,,,,{n}" for n in range(1_200))]
    data_dir = add_rows(
        inbox, landing_files=[make_landing_file("users/public/a.csv", "\n".join(lines))]
    )

    def write_batch(collection, batch):
        assert collection == "public_users"
        (tmp_path / f"{uuid.uuid4()}.batch").write_text(
            " ".join(d["username"] for d in batch)
        )

    loaded = collect_rows(
        accounts.user_documents_load(spark, data_dir, output_dir, writer=write_batch)
    )
    batches = [path.read_text().split() for path in tmp_path.glob("*.batch")]
    assert max(map(len, batches)) == 499
    assert sorted(sum(batches, [])) == sorted(f"user{n}" for n in range(1_100))
    assert report(output_dir, "user_documents_load") == {"lines": 1_200}

    assert_same_rows(accounts.user_documents_load(spark, data_dir, output_dir), loaded)
    outbox = [
        batch["documents"] for batch in read_json_lines(Path(output_dir, "outbox"))
    ]
    assert max(map(len, outbox)) == 499
    assert_same_rows(sum(outbox, []), loaded)


def test_all_technology_combinations_are_written_to_table_outbox_and_csv(
    spark, data_dir, output_dir
):
    accounts.account_documents_load(spark, data_dir, output_dir)
    combinations_df = Lake(spark, output_dir).table("tech_dummy").read()
    flags_by_id = {row.id: row[1:] for row in combinations_df.collect()}
    assert flags_by_id == {
        str(n): tuple(digit == "1" for digit in f"{n:05b}") for n in range(32)
    }
    (batch,) = read_json_lines(Path(output_dir, "outbox", "tech_dummy"))
    assert_same_rows(batch["documents"], combinations_df)
    assert {
        row["id"] for row in read_csv_rows(Path(output_dir, "csv", "tech_dummy"))
    } == set(flags_by_id)


def test_topics_are_shared_and_keywords_are_sampled_per_user(spark, inbox, output_dir):
    topic_keywords = {
        f"topic {t}": [f"{t}/{n}" for n in range(700 if t % 2 else 3)]
        for t in range(13)
    }
    data_dir = add_rows(
        inbox,
        trusted_questions=[
            question(None, keywords, topic=topic)
            for topic, keywords in topic_keywords.items()
        ],
        user_exports=add_row_numbers(
            "row_no",
            [make_export(1, 1, "old"), make_export(2, 1, "new"), make_export(1, 2)],
        ),
    )
    interests = collect_rows(user_topic_keywords(spark, data_dir, output_dir))
    topics = run_duckdb_query(
        data_dir, "SELECT topic FROM trusted_questions ORDER BY md5(topic) LIMIT 10"
    )
    expected = [
        (*user, row["topic"]) for user in [("1", "new"), ("2", None)] for row in topics
    ]
    assert sorted(tuple(row.values())[:3] for row in interests) == sorted(expected)
    for row in interests:
        assert row["keywords"] == sorted(
            set(row["keywords"]) & set(topic_keywords[row["topic"]])
        )
        assert (
            row["keyword_count"]
            == len(row["keywords"])
            == min(500, len(topic_keywords[row["topic"]]))
        )
    samples = [
        tuple(row["keywords"]) for row in interests if row["keyword_count"] == 500
    ]
    assert len(set(samples)) == len(samples) > 0

    user_topic_keywords(spark, data_dir, output_dir)
    assert_same_rows(spark.table("user_interests"), interests)
    assert_same_rows(read_table_rows(output_dir, "user_interests"), interests)


def test_topics_can_be_sampled_per_user(spark, data_dir):
    interests_df = user_topic_keywords(spark, data_dir, own_topics=True)
    expected = run_duckdb_query(
        data_dir, f"SELECT user_id, topic FROM ({sql.USER_TOPICS_PER_USER})"
    )
    assert_same_rows(interests_df.select("user_id", "topic"), expected)
