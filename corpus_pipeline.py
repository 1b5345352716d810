"""Build a training mix from raw documents: filter by toxicity and language, deduplicate, decontaminate, then mix.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
Models are trained on the stage's own input. All stages preserve extra columns, return empty output for empty
input, and process texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm.corpus import read_table
from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.language import drop_unidentified, train_language_id_with_holdout
from tallylake.llm.mixing import mix_sources
from tallylake.llm.similar_texts import drop_similar_texts
from tallylake.llm.toxicity import drop_toxic, train_toxicity_with_holdout
from tallylake.runtime.workspace import replace_materialized


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are scored as having no terms."""
    return drop_toxic(docs, train_toxicity_with_holdout(spark, docs, sf_dir))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, or whose text is null or contains no letters."""
    return drop_unidentified(docs, train_language_id_with_holdout(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping a single row with the smallest id per cluster."""
    return drop_similar_texts(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3. The ``copy`` index starts at 1."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
