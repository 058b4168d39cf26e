from asklake.plans.topics import sql
from asklake.plans.topics.prediction import (
    fit_topic_model,
    predict_topics,
    topic_prediction,
)
from asklake.plans.topics.statistics import topic_stats_approx
from asklake.runtime.scratch import materialize
from asklake.sources.tables import read_table
from tests.support.odd_rows import add_row_numbers, question
from tests.support.tables import add_rows, run_duckdb_query, report


def test_approximate_stats_are_within_error_bounds(spark, larger_data_dir):
    approx_stats = {
        row.topic: row for row in topic_stats_approx(spark, larger_data_dir).collect()
    }
    for exact in run_duckdb_query(larger_data_dir, sql.EXACT_TOPIC_STATS):
        row, votes = approx_stats.pop(exact["topic"]), exact["upvotes"]
        assert row.row_count == exact["row_count"]
        for column in ("authors", "keywords"):
            assert abs(row[column] - exact[column]) <= max(2, 0.05 * exact[column])
        for value, quantile in [(row.upvotes_p50, 0.5), (row.upvotes_p95, 0.95)]:
            target_rank, tolerance = quantile * len(votes), 0.01 * len(votes) + 1
            valid_values = [
                vote
                for rank, vote in enumerate(votes, 1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert value in (valid_values or [None])
    assert not approx_stats


def test_saved_model_predicts_held_out_topics(spark, larger_data_dir, output_dir):
    predictions = topic_prediction(spark, larger_data_dir, output_dir).collect()
    test_rows = [row for row in predictions if row.role == "test"]
    accuracy = sum(row.topic == row.predicted_topic for row in test_rows) / len(
        test_rows
    )
    assert accuracy >= 0.55
    expected_metrics = {"test_rows": len(test_rows), "accuracy": accuracy}
    assert report(output_dir, "topic_prediction") == expected_metrics

    titles_df = read_table(spark, larger_data_dir, "trusted_questions").select(
        "row_no", "title"
    )
    rescored_df = predict_topics(
        titles_df.dropna(), spark.read.parquet(f"{output_dir}/topic_model")
    )
    rescored_topics = dict(rescored_df.select("row_no", "predicted_topic").collect())
    assert all(
        rescored_topics[row.row_no] == row.predicted_topic for row in predictions
    )


def test_predicts_only_training_topics_even_with_empty_vocabulary(spark, inbox):
    examples = [
        ("Learned", "?"),
        ("Held out", "secret"),
        ("Other", "secret"),
        (None, ""),
        ("", None),
    ]
    rows = [question(None, None, topic=topic, title=title) for topic, title in examples]
    data_dir = add_rows(
        inbox, trusted_questions=add_row_numbers("row_no", rows, start=4)
    )
    assert sorted(topic_prediction(spark, data_dir).collect()) == [
        (5, "test", "Held out", "Learned"),
        (6, "unlabelled", "Other", "Learned"),
        (7, "unlabelled", None, "Learned"),
    ]


def test_model_retains_full_vocabulary_with_thousands_of_topics(spark):
    train_df = spark.range(7_500).selectExpr(
        "id AS row_no", "concat('word', id) AS title", "string(id % 2500) AS topic"
    )
    predictions_df = predict_topics(train_df, materialize(fit_topic_model(train_df)))
    assert predictions_df.filter("topic = predicted_topic").count() == 7_500
