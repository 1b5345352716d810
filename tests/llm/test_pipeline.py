"""Tests for the corpus pipeline on sample data augmented with synthetic documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm.corpus import read_table
from tallylake.runtime.workspace import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_keyed_documents,
    with_clashing_columns,
)
from tests.support import sample_data_dir


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return sample_data_dir("sf0.01")


def test_each_stage_drops_only_its_target_documents(spark, corpus_dir):
    sample_df, labels_df, benchmark_df = (
        read_table(spark, corpus_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_df = sample_df.join(labels_df, "doc_id").where(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 2000"
    )
    # Reverse the word order so each text stays clean but is not a near-duplicate of any other.
    texts = [
        " ".join(row.text.split()[::-1])
        for row in clean_df.dropDuplicates(["n_chars"]).orderBy("doc_id").take(8)
    ]
    expected_drops = {
        "toxicity": [(2000, f"{texts[0]} stupid worthless idiot")],
        "language_id": [
            (2001, "Совсем другой язык и другие буквы."),
            (2002, None),
            (2003, ""),
            (2004, "12345"),
        ],
        "near_duplicates": [(2006, texts[1]), (2007, f"{texts[1]} and the end")],
        "decontamination": [(2008, f"{texts[2]} {benchmark_df.first().text}")],
    }
    valid_rows = [
        (2005, texts[1]),
        (2005, texts[1]),
        (None, texts[3]),
        (2009, f"{texts[4]}\n" * 300),
    ]
    synthetic_df = make_keyed_documents(
        spark, [*valid_rows, *(row for rows in expected_drops.values() for row in rows)]
    )
    docs_df = with_clashing_columns(
        sample_df.unionByName(synthetic_df, allowMissingColumns=True)
    )

    def collect_synthetic_ids(df) -> set:
        return {
            row.doc_id
            for row in df.where("doc_id IS NULL OR doc_id >= 2000")
            .select("doc_id")
            .collect()
        }

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_synthetic_ids(docs_df) - collect_synthetic_ids(filtered_df) == {
            doc_id for doc_id, _ in expected_drops[name]
        }
        assert filtered_df.count() > 0.8 * docs_df.count()
        docs_df = filtered_df
    mixed_df = materialize(mix_stage(spark, docs_df, corpus_dir))
    assert mixed_df.agg(F.max("copy")).first()[0] in (2, 3)
    assert (
        mixed_df.select("doc_id", "text")
        .subtract(docs_df.select("doc_id", "text"))
        .isEmpty()
    )
    assert_clashing_columns_preserved(mixed_df)


def test_empty_tables_pass_through_all_stages(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
