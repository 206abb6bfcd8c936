"""Helpers for building test documents. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support.tables import create_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc hash key id size line place tokens row lane item score spans secrets fingerprint n_words a.b".split()


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_other_columns_unchanged(result, *output_columns):
    """Assert that conflicting non-output columns are unchanged and no duplicate or temporary columns remain."""
    assert len(set(result.column_names)) == len(result.column_names)
    assert not [name for name in result.column_names if name.startswith("_")]
    assert all(
        set(result[name].to_pylist()) == {"mine"}
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )


def words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=5000):
    return " ".join(words(count, seed, vocabulary))


def edge_case_rows():
    """Return rows covering null, empty, blank and very long text, duplicate rows, duplicate IDs and null IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, random_text(60_000, seed=904)),
        (905, random_text(70, seed=905)),
        (905, random_text(70, seed=905)),
        (906, random_text(60, seed=906)),
        (906, random_text(60, seed=907) + " é\U0001f3c6\x00"),
        (None, random_text(80, seed=908)),
        (None, None),
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
