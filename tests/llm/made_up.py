"""Synthetic documents for tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CLASHING_COLUMNS = "block bucket class_id copies key node offset row score size target ticket vector".split()


def generate_words(seed, num_words):
    """Return a list of random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, with extra columns to catch name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table))
