"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null and empty texts, a null ID, an ID shared by two texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text that nobody gave an id"),
    (9004, "one of two texts under the same id"),
    (9004, "Ünïcode ÉÉ 漢字 🙂 \x00 and more"),
    (9005, "the very same row, twice over"),
    (9005, "the very same row, twice over"),
]

_SYLLABLES = "ba be bo da de di ka ko la le lu ma mi na no pa pe ra ri ro sa su ta te tu vé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, in which short words repeat most often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a two-partition DataFrame from ``(doc_id, text, ...)`` rows."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add constant columns, to test name collisions with an operator's internal columns."""
    return docs.withColumns(dict.fromkeys(names, lit("mine")))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
