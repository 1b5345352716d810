"""Corpus table access and document helpers shared by operators: scoring, sampling and applying decisions.

A document is a row with an integer ``doc_id`` and a ``text``. Operators never depend on its other columns by name,
and a column that an operator adds overwrites any existing column of the same name.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm.words import iter_text_chunks
from tallylake.operators.joins import lookup_join
from tallylake.runtime.workspace import materialize

TextMetricsFn = Callable[[list[bytes]], Mapping[str, Sequence]]

ROW_KEY = "struct<doc_id bigint, content bigint>"

_MAX_BROADCAST_ROWS = 1_000_000
_OVERSAMPLE_MARGIN = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to the given fold, based on the CRC32 of ``doc_id``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def compute_text_metrics(
    text_col: Column | str, metrics_fn: TextMetricsFn, schema_ddl: str
) -> Column:
    """Compute a metrics struct for each text. ``metrics_fn`` maps a list of texts to the columns in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def text_metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                pa.RecordBatch.from_pydict(metrics_fn(chunk), arrow_schema)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.Table.from_batches(
                results, arrow_schema
            ).to_struct_array().combine_chunks()

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return text_metrics_udf.asNondeterministic()(text_col)


def with_text_metrics(
    df: DataFrame, text_col: str, metrics_fn: TextMetricsFn, schema_ddl: str
) -> DataFrame:
    """Add the fields from :func:`compute_text_metrics` as columns. Only the text is sent to Python workers."""
    metrics_col = unique_column_name(df, "measures")
    columns = {
        name: F.col(metrics_col)[name] for name in StructType.fromDDL(schema_ddl).names
    }
    return (
        df.withColumn(
            metrics_col, compute_text_metrics(text_col, metrics_fn, schema_ddl)
        )
        .withColumns(columns)
        .drop(metrics_col)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int, seed: int
) -> DataFrame:
    """Draw a deterministic stratified sample of at most ``rows_per_label`` documents per label.

    ``labels`` has the columns ``doc_id`` and ``label_col``. Rows with a null in either are skipped, and duplicate
    documents are sampled once. The result has ``doc_id``, ``label``, ``text`` and ``weight``, the number of labelled
    rows that each sampled row represents.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    with_counts = lookup_join(
        valid_labels,
        valid_labels.groupBy("label").agg(F.count("*").alias("labelled")),
        ["label"],
    )
    rand = deterministic_uniform(seed, "doc_id")
    # Downsample to about twice the sample size first, so that no task has to sort all rows of a label.
    candidates = with_counts.where(
        rand * F.col("labelled") < 2 * rows_per_label + _OVERSAMPLE_MARGIN
    ).distinct()
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy(rand, "doc_id"))
    )
    weight = F.greatest(F.col("labelled") / rows_per_label, F.lit(1.0)).alias("weight")
    sampled = materialize(
        ranked.where(F.col("rank") <= rows_per_label).select("doc_id", "label", weight)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled), "doc_id"
    )
    return sampled_docs.groupBy(*sampled.columns).agg(F.min("text").alias("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise joins shuffle the table.

    This triggers a count and ignores row width, so ``df`` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, to distinguish documents with null or duplicate IDs."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [
        expr for name in columns for expr in (F.col(name), F.col(name).isNull())
    ]
    # Match the key's materialized type exactly. A cast in a join would shuffle the texts a second time.
    return F.struct("doc_id", F.xxhash64(*hash_inputs)).cast(ROW_KEY)


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Deduplicate documents by ``join_key`` and inner join ``decisions`` on its ``key``, adding its other columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed_docs = docs.withColumn(key_col, join_key).drop(
        *(name for name in decisions.columns if name != "key")
    )
    # Rows with the same key can differ only in their extra columns. Order by those to deduplicate deterministically.
    tiebreakers = [
        F.col(_quote_identifier(name)) for name in keyed_docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*tiebreakers))
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).where(F.col(rank_col) == 1)
    return deduplicated.join(decisions.withColumnRenamed("key", key_col), key_col).drop(
        key_col, rank_col
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
