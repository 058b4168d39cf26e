from asklake.runtime.scratch import SHUFFLE_CLEANUP_SETTING
from asklake.runtime.session import by_default


def test_defaults_apply_only_to_unset_config_keys(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_temporary_default_applies_until_last_context_exits(spark):
    outer, inner = (
        by_default(spark, SHUFFLE_CLEANUP_SETTING, "true") for _ in range(2)
    )
    with outer:
        with inner:
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_temporary_default_does_not_override_user_config(spark):
    with by_default(spark, "spark.sql.session.timeZone", "UTC"):
        assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
