"""Prepare training tokens from raw documents: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of corpus tables. All stages but the last return ``DOCUMENT_COLUMNS``.
See each stage's underlying operator for its handling of nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.folders import materialize, scratch_scope
from eventmill.llm import byte_bpe, line_dedup, mixing, plans, quality, simhash
from eventmill.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Keep all if no labels exist."""
    labels = plans.read_training_labels(spark, sf_dir)
    model = quality.fit_quality_model(quality.extract_document_features(docs), labels)
    return quality.filter_by_quality_score(docs.select(*DOCUMENT_COLUMNS), model)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. This stage keeps emptied documents."""
    return _recompute_char_counts(
        line_dedup.drop_common_lines(docs.select(*DOCUMENT_COLUMNS))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID per SimHash cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default mixture. Each source's last document may be truncated."""
    mixture_plan = plans.plan_default_mixture(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_char_counts(mixing.sample_mixture(mixture_plan))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode to the original text."""
    output_cols = ("n_tokens", "ids", "decoded")
    encoded = byte_bpe.encode_texts(docs, plans.load_default_tokenizer(), output_cols)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up intermediate results afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the tokens as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
