"""Check that plans avoid unnecessary shuffles of the text column, which dominates corpus size."""

import pytest

import corpus_pipeline
from eventmill.llm import plans, sharding
from tests.llm.corpora import create_documents_df, get_shuffle_schemas


@pytest.fixture
def docs(spark, as_if_large, tmp_path):
    texts = [f"Made-up text number {i}.\nMade-up footer." for i in range(20)]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    return plans.read_table(spark, str(tmp_path), "documents")


def count_text_shuffles(df) -> int:
    return sum("text:string" in schema for schema in get_shuffle_schemas(df))


@pytest.mark.parametrize("plan", [plans.source_mixture, plans.simhash_groups])
def test_text_is_not_shuffled_when_absent_from_output(spark, docs, tmp_path, plan):
    result_df = plan(spark, str(tmp_path))
    assert get_shuffle_schemas(result_df)
    assert count_text_shuffles(result_df) == 0


@pytest.mark.parametrize("name", ["line_dedup", "simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_text_once(spark, docs, tmp_path, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert count_text_shuffles(stage(spark, docs, str(tmp_path))) == 1


def test_sharding_shuffles_text_once(docs):
    assert count_text_shuffles(sharding.interleave_shards(docs, n_shards=4)) == 1


def test_sharding_includes_shuffle_keys_only_in_text_shuffle(docs):
    schemas = get_shuffle_schemas(sharding.interleave_shards(docs, n_shards=4))
    schemas_with_key = [schema for schema in schemas if "lot:bigint" in schema]
    assert len(schemas_with_key) == 1 and "text:string" in schemas_with_key[0]
