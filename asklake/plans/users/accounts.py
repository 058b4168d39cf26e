"""Bootstrap user accounts, profiles, credentials and documents from CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions.hashing import hmac_sha256, lane
from asklake.operators.dedup import last_per_key
from asklake.operators.ranking import number_rows, with_running_offset
from asklake.operators.skew import salted_join
from asklake.operators.tiles import self_join_within_groups
from asklake.operators.validation import drop_incomplete_rows
from asklake.plans.users.exports import (
    NO_CHOICE,
    TECH_COMBINATIONS,
    chosen_favorites,
    tech_flags,
)
from asklake.runtime.scratch import materialize
from asklake.sources import sinks
from asklake.sources.landing import parse_csv_lines
from asklake.sources.schemas import FAVORITES, PROFILE_FLAGS
from asklake.sources.store import Lake
from asklake.sources.tables import read_table

EMAIL_DOMAIN = "mail.invalid"
WRITE_BATCH_SIZE = 499
LINE_ORDER = ("file_name", "position")
PUBLIC_COLUMNS = (*PROFILE_FLAGS, "username", *FAVORITES, "tech_dummy_id")

# The interest flag that must be set for each favorite field to be populated.
FAVORITE_TO_FLAG = {
    "favorite_sport": "sports",
    "favorite_league": "sports",
    "favorite_athlete": "sports",
    "favorite_team": "sports",
    "favorite_brand": "tech",
    "favorite_movie": "video",
    "favorite_genre": "video",
    "favorite_actor": "video",
    "favorite_director": "video",
}


def build_accounts(files: DataFrame) -> DataFrame:
    """Build accounts with sequential ids by cross joining first and last names within each file."""
    names = materialize(
        parse_csv_lines(files, "users/names/", ["first_name", "last_name"])
    )
    file_stats = names.groupBy("file_name").agg(F.count("*").alias("group_size"))
    file_stats = with_running_offset(
        file_stats, ["file_name"], F.col("group_size") * F.col("group_size"), "start"
    )

    first_name = F.col("left.first_name")
    last_name = F.col("right.last_name")
    pair_index = F.col("left.position") * F.col("left.group_size") + F.col(
        "right.position"
    )
    username = F.concat(F.lower(first_name), F.lower(last_name))
    return self_join_within_groups(
        names.join(file_stats, "file_name"), "file_name"
    ).select(
        (F.col("left.start") + pair_index).alias("id"),
        first_name,
        last_name,
        username.alias("username"),
        F.concat(username, F.lit(f"@{EMAIL_DOMAIN}")).alias("email"),
    )


def accounts_from_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate demo accounts from the name lists and export their names and emails as CSV."""
    lake = Lake(spark, output_dir)
    files = read_table(spark, data_dir, "landing_files")
    accounts = lake.table("accounts").overwrite(build_accounts(files))
    sinks.replace_files(
        accounts.drop("email"), lake.path("csv", "private_users"), "csv"
    )
    sinks.replace_files(
        accounts.select("id", "email"), lake.path("csv", "auth_users"), "csv"
    )
    return accounts


def public_profiles_generate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Generate a synthetic public profile for each demo account and export the profiles as CSV.

    Each interest flag is set with probability 0.5. Favorites for the enabled interests are sampled
    uniformly from the distinct values in the user exports. Sampling is based on a hash of ``seed``
    and the account id, so reruns are deterministic.
    """

    def sample_index(field_name: Column, num_choices: Column | int) -> Column:
        return lane([F.lit(seed), "id", field_name], num_choices)

    accounts = build_accounts(read_table(spark, data_dir, "landing_files"))
    flags = [(sample_index(F.lit(flag), 2) == 1).alias(flag) for flag in PROFILE_FLAGS]
    tech_dummy_id = sample_index(F.lit("tech_dummy_id"), TECH_COMBINATIONS).alias(
        "tech_dummy_id"
    )
    profiles = materialize(accounts.select("id", "username", *flags, tech_dummy_id))

    favorite_values = chosen_favorites(
        read_table(spark, data_dir, "user_exports")
    ).distinct()
    choices = materialize(
        number_rows(favorite_values, ["value"], "choice", within=["field"])
    )
    choice_counts = choices.groupBy("field").count()
    enabled_fields = [
        F.when(F.col(flag), field) for field, flag in FAVORITE_TO_FLAG.items()
    ]
    sampled_choices = (
        profiles.select("id", F.explode(F.array(*enabled_fields)).alias("field"))
        .join(F.broadcast(choice_counts), "field")
        .withColumn(
            "choice", sample_index(F.col("field"), F.col("count")).cast("long") + 1
        )
    )
    favorites = (
        salted_join(sampled_choices, choices, ["field", "choice"])
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias(
                "chosen"
            )
        )
    )
    favorite_cols = {
        field: F.coalesce(F.col("chosen")[field], F.lit(NO_CHOICE))
        for field in FAVORITES
    }
    profiles = profiles.join(favorites, "id", "left").withColumns(favorite_cols)

    lake = Lake(spark, output_dir)
    saved_profiles = lake.table("public_profiles").overwrite(
        profiles.select("id", *PUBLIC_COLUMNS)
    )
    csv_flags = [
        F.when(F.col(f), "True").otherwise("False").alias(f"{f}?")
        for f in PROFILE_FLAGS
    ]
    csv_profiles = saved_profiles.select(
        *csv_flags, *PUBLIC_COLUMNS[len(PROFILE_FLAGS) :]
    )
    sinks.replace_files(csv_profiles, lake.path("csv", "public_users"), "csv")
    return saved_profiles


def auth_import_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    salt: str = "demo-salt",
) -> DataFrame:
    """Build ``auth_import_records`` for an auth service, keeping the last record per ``uid``.

    Passwords are hashed in the task that reads them, so plaintext never reaches shuffle files or
    outputs.
    """
    files = read_table(spark, data_dir, "landing_files")
    lines = materialize(
        parse_csv_lines(files, "users/auth/", ["uid", "email", "password"])
        .withColumn("password_salt", F.lit(salt))
        .withColumn("password_hash", hmac_sha256(F.col("password"), salt))
        .drop("password")
    )
    records = last_per_key(
        drop_incomplete_rows(lines, "uid"), ["uid"], LINE_ORDER
    ).drop(*LINE_ORDER)
    lake = Lake(spark, output_dir)
    saved_records = lake.table("auth_import_records").overwrite(records)

    line_count, valid_count = lines.agg(F.count("*"), F.count("uid")).first()
    imported_count = saved_records.count()
    lake.report(
        "auth_import_records",
        imported=imported_count,
        dropped_without_id=line_count - valid_count,
        dropped_as_superseded=valid_count - imported_count,
    )
    return saved_records


def load_documents(
    documents: DataFrame,
    lake: Lake,
    collection: str,
    key: str,
    writer: sinks.BatchWriter | None,
) -> DataFrame:
    """Write documents in batches that fit the document store's per-write limit.

    Batches are sent to ``writer`` if provided, or written to ``outbox/<collection>`` as one JSON
    line each. The documents are then upserted by ``key`` into the lake's mirror of the collection.
    """
    documents = materialize(documents)
    batches = sinks.batch_documents(documents, WRITE_BATCH_SIZE)
    if writer:
        sinks.send_batches(batches, collection, writer)
    else:
        sinks.replace_files(batches, lake.path("outbox", collection), "json")
    return lake.table(collection, keys=[key]).upsert(documents)


def user_documents_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    writer: sinks.BatchWriter | None = None,
) -> DataFrame:
    """Load the public profile files into the ``public_users`` collection, keyed by username.

    Deduplicates by username, keeping the last line. ``batch_no`` is that line's batch in the full
    ordered input, and ``writes`` is the username's line count before deduplication.
    """
    files = read_table(spark, data_dir, "landing_files")
    valid_lines = materialize(
        drop_incomplete_rows(
            parse_csv_lines(files, "users/public/", PUBLIC_COLUMNS), "username"
        )
    )
    numbered_lines = with_running_offset(
        valid_lines.fillna(""), LINE_ORDER, F.lit(1), "line_no"
    ).drop(*LINE_ORDER)
    documents = last_per_key(
        numbered_lines, ["username"], ["line_no"], F.count("*").alias("writes")
    ).select(
        "username",
        F.expr(f"line_no div {WRITE_BATCH_SIZE}").alias("batch_no"),
        *PROFILE_FLAGS,
        F.array(*FAVORITES).alias("favorites"),
        "tech_dummy_id",
        "writes",
    )
    lake = Lake(spark, output_dir)
    collection = load_documents(documents, lake, "public_users", "username", writer)
    lake.report("user_documents_load", lines=valid_lines.count())
    return collection


def account_documents_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    writer: sinks.BatchWriter | None = None,
) -> DataFrame:
    """Load the demo accounts into the ``private_users`` collection, keyed by id cast to string.

    Also loads the ``tech_dummy`` collection referenced by public profiles and exports it as CSV.
    """
    lake = Lake(spark, output_dir)
    combinations = spark.range(TECH_COMBINATIONS, numPartitions=1)
    flags = combinations.select(F.col("id").cast("string"), *tech_flags(F.col("id")))
    load_documents(flags, lake, "tech_dummy", "id", writer)
    sinks.replace_files(flags, lake.path("csv", "tech_dummy"), "csv")

    accounts = build_accounts(read_table(spark, data_dir, "landing_files"))
    documents = accounts.drop("email").withColumn("id", F.col("id").cast("string"))
    return load_documents(documents, lake, "private_users", "id", writer)
