"""Entry points that run each corpus operator on ``(spark, data_dir)`` with production settings.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding). A plan runs its operator over
the whole table and returns a compact summary of the result, with digests in place of texts.
Tokenizer files are read from ``TOKENIZER_DIR`` unless another directory is given.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.folders import work_folder
from eventmill.llm import (
    byte_bpe,
    embedding_dedup,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    token_counts,
)
from eventmill.llm.texts import text_or_empty

# DuckDB SQL equivalent of ``common_line_removal``.
COMMON_LINE_REMOVAL_SQL = (
    files(__package__).joinpath("sql/common_line_removal.sql").read_text()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def plan_default_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture of 1.5x the word count, with cyclic weights 3, 1, 2 and at most two epochs."""
    weights = mixing.cyclic_weights([3, 1, 2])
    return mixing.plan_mixture(docs, weights, total_share=1.5, max_epochs=2)


def load_default_tokenizer(
    tokenizer_dir: str | None = None,
) -> byte_bpe.ByteBpeTokenizer:
    """Load the byte-level BPE tokenizer with 50,256 ranks."""
    return byte_bpe.ByteBpeTokenizer(
        _get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), cluster and whether it is kept."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards balanced by row count, and return their manifest."""
    sharded = sharding.interleave_shards(
        read_table(spark, data_dir, "documents"), n_shards=8
    )
    text = text_or_empty("text")
    return sharding.write_shards(sharded, work_folder(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the paragraphs that mention them."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.fit_license_model(docs))
    return scanned.select("doc_id", "licenses", "findings")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using unigram decoding with the 32,000 SentencePiece pieces."""
    path = _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counter = token_counts.UnigramCounter.from_sentencepiece(path)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), counter
    )
    return counts.select("doc_id", "n_tokens")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count, digests and final end offset."""
    docs = read_table(spark, data_dir, "documents")
    outputs = ("n_tokens", "packed_ids", "decoded", "ends")
    return byte_bpe.encode_texts(
        docs, load_default_tokenizer(tokenizer_dir), outputs
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("last_offset"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model fitted on the training labels."""
    features = quality.extract_document_features(
        read_table(spark, data_dir, "documents")
    )
    model = quality.fit_quality_model(features, read_training_labels(spark, data_dir))
    scored = features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("measures")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``plan_default_mixture`` takes from each document."""
    mixture = plan_default_mixture(read_table(spark, data_dir, "documents"))
    return mixture.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and hash each document's remaining text."""
    cleaned = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
