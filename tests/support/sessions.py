"""SparkSession variants for tests."""

from touchline.operators.key_ranges import HOT_KEY_ROWS_SETTING


def key_splitting_session(spark):
    """Create a session with a low hot-key threshold to force key splitting, and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session
