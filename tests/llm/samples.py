"""Small sample documents for tests. All text is synthetic."""

import random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po"),
    "bb": ("sch", "ung", "ei", "ber", "ü", "keit", "ach", "tz"),
    "cc": ("да", "не", "ство", "при", "ов", "ра", "ли", "ко"),
}

# Column names that the operators use for temporary columns or in intermediate DataFrames.
CONFLICTING_COLUMNS = (
    "_document",
    "_found",
    "_fields",
    "_order",
    "_cell",
    "document",
    "row",
    "count",
    "a.b",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_clashing_columns_preserved(rows: list, *output_columns: str) -> None:
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert all(
            row[name] == "mine" for name in (*CONFLICTING_COLUMNS, *output_columns)
        )
