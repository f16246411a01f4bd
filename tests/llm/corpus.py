"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Null, blank and unusual texts. Non-ASCII whitespace is treated as part of a word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\n\nTwo  words\n\n",
    "no break here \x1c \x00 nul\x00",
    "ÉCOLE École 日本語のテキスト 😀😀 İstanbul ǅ ▁mark",
    "1234 5678 !!! ...",
    "x" * 5000,
    "again " * 300,
    "same line\nsame line\r\nsame line\n \n \nsame line",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(
    seed,
    num_words,
    syllables=("ta", "ren", "o", "mil", "sa", "ku", "ve", "lin", "do", "e", "pra"),
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words, **options):
    """Generate synthetic text with 10 words per sentence and 30 words per line."""
    words = generate_words(seed, num_words, **options)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def table(spark, **columns):
    """Create a DataFrame from columns given as (values, Arrow type) pairs."""
    return spark.createDataFrame(
        pa.table({name: pa.array(*column) for name, column in columns.items()})
    )


def documents(spark, texts, ids=None, **extra_columns):
    ids = list(range(len(texts)) if ids is None else ids)
    return table(
        spark,
        doc_id=(ids, pa.int64()),
        text=(list(texts), pa.string()),
        **extra_columns,
    )


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with output and intermediate columns."""
    common_names = (
        "row",
        "_route",
        "_result",
        "count",
        "spans",
        "lot",
        "node",
        "pack",
        "a.b",
    )
    return df.withColumns(
        {name: lit("theirs") for name in (*common_names, *extra_names)}
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def read_parquet_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
