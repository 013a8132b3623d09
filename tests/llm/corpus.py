"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mikomi.operators.lookup import BROADCAST_BYTES_SETTING
from mikomi.session import create_local_dataframe

NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "document row_key rows kept key serial data spans score ids n_tokens decoded fingerprint words"
    " position epoch ticket tokens count variant vector norm pivot query quality odd.name"
).split()


def generate_text(seed, n_words, vocabulary=5_000):
    """Generate ``n_words`` random words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('aébKñ字')}{rng.randrange(vocabulary):x}" for _ in range(n_words)
    )


def make_edge_case_rows():
    """Build (doc_id, text) rows with nulls, empty and long texts, ties, duplicate IDs and rows."""
    shared_text = generate_text("shared", 120)
    long_text = generate_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, shared_text),
        (None, generate_text("nameless", 90)),
        (None, generate_text("nameless", 90)),
        (-4, f"{generate_text(4, 70)} {shared_text}"),
        (5, shared_text),
        (5, shared_text),
        (5, generate_text(5, 130)),
        (6, shared_text.replace(" ", "\n ")),
        (7, generate_text(7, 100)),
        (7, generate_text(7, 100)),
        (8, long_text),
        (9, f"{long_text[60_000:70_000]} {generate_text(9, 60)}"),
        (10, "again " * 400),
        (11, "again " * 55),
        (12, "x" * 5_000),
        (13, "12 345 !!!"),
        (14, "İ ΟΔΟΣ \x00 e\N{COMBINING ACUTE ACCENT} 😀\xa0\x1c"),
        (2**62, "one"),
    ]


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a repartitioned DataFrame of ``rows`` with extra columns to test name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(partitions)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def read_table_rows(data_dir, *columns, name="documents"):
    """Read the given columns of a Parquet table as a list of row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def row_multiset(df, *columns):
    """Count the occurrences of each combination of values in ``columns`` (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
