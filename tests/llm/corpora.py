"""Helpers for building small test corpora and embeddings. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  spaces  around\t\tand\n\n\nbetween \n words  ",
    "ÉCOLE École école İstanbul STRASSE Straße",
    "no\u00a0break\u00a0 \n\u2003em\u2028line\x85next\x1c\x1f separators\u3000\n",
    "日本語のテキスト 🌱🌱 a\u0301 👩\u200d👩\u200d👧",
    "it's they'RE we'll'd 12345 3rd x1y2 '''s",
    "<|endoftext|> <s> <unk> <0x41> ▁marked▁ nul\0byte",
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

_SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ter",
    "su",
    "ra",
    "ven",
    "di",
    "os",
    "pel",
    "é",
    "tha",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    parts = []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        parts += [" ".join(words).capitalize() + ".", rng.choice("  \n")]
        n_words -= length
    return "".join(parts[:-1])


def generate_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate text with a randomly chosen defect that makes it unsuitable for training."""
    words = generate_prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(f"{word}$$$" for word in words),
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:2] * (n_words // 2)),
        ]
    )


def create_documents_df(
    spark: SparkSession, texts, ids=None, sources=None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(
            ids, texts, sources or ["web"] * len(texts), strict=True
        )
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def create_skewed_documents_df(
    spark: SparkSession, n_rows: int, hot_id: int | None
) -> DataFrame:
    """Create documents in 24 partitions, where every third row is a copy of the same document."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(n_rows, numPartitions=24).select(
        F.when(is_hot, F.lit(hot_id)).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_hot, "copied text")
        .otherwise(F.format_string("text %d", "id"))
        .alias("text"),
        F.lit("web").alias("source"),
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Count output rows per final-stage task, with AQE off so no partitions coalesce or split."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = df.select("*", F.spark_partition_id()).collect()
    return list(Counter(row[-1] for row in rows).values())


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle exchange in the physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]


def create_embeddings_df(spark: SparkSession, vectors, ids=None) -> DataFrame:
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    return spark.createDataFrame(
        list(zip(ids or range(len(embeddings)), embeddings)), EMBEDDINGS_SCHEMA
    )


def with_clashing_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each holding its own name."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in [*column_names.split(), "a.b"]]
    )
