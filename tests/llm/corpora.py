"""Small test corpora and helpers. All corpus text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One  two\tthree\n",
    "ünï 漢字 😀 x\xa0y z w \x1c \x85 \x00",
    "ho " * 40,
    "a b " * 30,
    "x" * 5000,
    "line\r\nline\r\n\n\nline\r",
]


def make_corpus_df(spark, rows, *extra_columns):
    return make_df(
        spark, rows, ", ".join(["doc_id bigint", "text string", *extra_columns])
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_table_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
