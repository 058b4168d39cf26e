"""Train a title classifier to predict topics for questions the topic lookup does not cover."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asklake.operators.skew import salted_join, with_group_totals
from asklake.operators.validation import drop_incomplete_rows
from asklake.runtime.scratch import materialize
from asklake.sources.lookups import FALLBACK_TOPIC
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

HOLDOUT_INTERVAL = 5


def fit_topic_model(training_data: DataFrame) -> DataFrame:
    """Fit a model on ``title, topic`` rows and return it as ``word, topic, weight, baseline``.

    Uses complement naive Bayes (Rennie et al., 2003), which needs a single counting pass and
    handles class imbalance. A topic's score is its ``baseline`` for each in-vocabulary word in the
    title, plus the ``weight`` of each of those words seen with the topic. No words or topics are
    pruned. The row with a null ``word`` holds the most frequent topic.
    """
    counts = materialize(
        training_data.select(_explode_distinct_words(), "topic")
        .groupBy("word", "topic")
        .count()
    )
    smoothed_total = counts.agg(F.sum("count") + F.count_distinct("word")).scalar()
    counts = with_group_totals(counts, ["topic"], "word", in_topic=(F.sum, "count"))
    smoothed_word_count = F.sum("count").over(Window.partitionBy("word")) + 1
    weights = counts.select(
        "word",
        "topic",
        _fixed_point_log(
            smoothed_word_count / (smoothed_word_count - F.col("count"))
        ).alias("weight"),
        _fixed_point_log(smoothed_total - F.col("in_topic")).alias("baseline"),
    )
    majority_topic = (
        training_data.groupBy("topic")
        .count()
        .orderBy(F.desc("count"), "topic")
        .limit(1)
    )
    return weights.unionByName(majority_topic.select("topic"), allowMissingColumns=True)


def predict_topics(questions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` to rows with a unique ``row_no`` and a ``title``.

    Predicts the highest-scoring topic among those seen with any word in the title. Falls back to
    the most frequent topic if the title has no in-vocabulary words.
    """
    topic_weights = F.collect_list(F.struct("topic", "weight", "baseline")).alias(
        "evidence"
    )
    weights_by_word = (
        drop_incomplete_rows(model, "word").groupBy("word").agg(topic_weights)
    )
    top_topics = (
        salted_join(
            questions.select("row_no", _explode_distinct_words()),
            weights_by_word,
            ["word"],
        )
        .withColumn("known_words", F.count("*").over(Window.partitionBy("row_no")))
        .select("row_no", "known_words", F.inline("evidence"))
        .groupBy("row_no", "topic")
        .agg(
            (F.sum("weight") + F.max(F.col("known_words") * F.col("baseline"))).alias(
                "score"
            )
        )
        .groupBy("row_no")
        .agg(F.max(F.struct("score", "topic"))["topic"].alias("predicted_topic"))
    )
    majority_topic = model.filter(F.col("word").isNull()).select("topic").scalar()
    predictions = questions.join(top_topics, "row_no", "left")
    return predictions.withColumn(
        "predicted_topic", F.coalesce("predicted_topic", majority_topic)
    )


def topic_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a topic for each unlabelled question and save the model as ``topic_model``.

    A fifth of the labelled rows is held out as a test set and also scored to measure accuracy.
    """
    questions = drop_incomplete_rows(
        read_table(spark, data_dir, "trusted_questions"), "title"
    )
    split = (
        F.when(
            F.col("topic").isNull() | F.col("topic").isin("", FALLBACK_TOPIC),
            "unlabelled",
        )
        .when(F.col("row_no") % HOLDOUT_INTERVAL == 0, "test")
        .otherwise("training")
    )
    questions = questions.select("row_no", split.alias("role"), "topic", "title")
    inference_data = questions.filter(F.col("role") != "training")

    lake = Lake(spark, output_dir)
    model = fit_topic_model(questions.filter(F.col("role") == "training"))
    model = lake.table("topic_model").overwrite(model)
    predictions = predict_topics(inference_data, model).select(
        "row_no", "role", "topic", "predicted_topic"
    )
    saved_predictions = lake.table("topic_predictions").overwrite(predictions)

    is_correct = F.col("topic").eqNullSafe(F.col("predicted_topic")).cast("int")
    test_predictions = saved_predictions.filter(F.col("role") == "test")
    metrics = test_predictions.agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    lake.report("topic_prediction", **metrics.first().asDict())
    return saved_predictions


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e9 as a long, so that sums are order-independent."""
    return F.round(F.log(value) * 1e9).cast("long")
