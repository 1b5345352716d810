"""Helpers for building small test inputs and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallylake.crosscheck import with_shared_definitions
from tallylake.domains import ALL_DOMAINS, bronze_schema
from tallylake.operators.cleaning import clean
from tallylake.operators.wide import ATTRIBUTES
from tallylake.reports.measures import (
    COST_PER_VOTE,
    TOTAL_ASSETS,
    TOTAL_SPENDING,
    TOTAL_VOTES,
)
from tallylake.runtime.actions import create_local_df

ELECTION_DAY = datetime.date(2022, 10, 2)
DEFAULT_CONTEST = {"ano": 2022, "sg_uf": "SP", "ds_cargo": "DEPUTADO FEDERAL"}

_CAMPAIGN_TYPES = {
    "ano": "int",
    **dict.fromkeys(["sq_candidato", *ATTRIBUTES], "string"),
    **dict.fromkeys([TOTAL_ASSETS, TOTAL_SPENDING, COST_PER_VOTE], "decimal(15,2)"),
    TOTAL_VOTES: "bigint",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after the 2022 election."""
    return ELECTION_DAY + datetime.timedelta(offset)


def make_raw_df(
    spark: SparkSession, domain: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a raw DataFrame with values for the space-separated ``columns``.

    The year and ingestion date use the defaults from :func:`records`; all other columns are null.
    """
    schema = bronze_schema(domain)
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in records(columns, rows)],
        schema,
    )


def make_clean_df(
    spark: SparkSession, domain: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with :func:`make_raw_df` and clean it, parsing amounts as decimals."""
    return clean(make_raw_df(spark, domain, columns, rows), exact_money=True)


def make_campaigns_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a wide-table DataFrame, defaulting to a single contest and sequential keys ("0", "1", ...)."""
    campaigns = (
        {**DEFAULT_CONTEST, "sq_candidato": str(key), **dict(zip(columns, row))}
        for key, row in enumerate(rows)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _CAMPAIGN_TYPES.items())
    return create_local_df(
        spark,
        [[row.get(name) for name in _CAMPAIGN_TYPES] for row in campaigns],
        schema,
    )


def records(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    """Convert rows to dicts keyed by column, defaulting the year to 2022 and the ingestion date to election day."""
    defaults = {"ano": 2022, "ingestion_date": ELECTION_DAY}
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_raw(path: Path, domain: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the domain's bronze schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(bronze_schema(domain))), path
    )


def write_file(path: Path, text: str) -> None:
    """Write text as ISO-8859-1, the encoding of the source files."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("iso-8859-1"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for domain in ALL_DOMAINS:
            connection.read_parquet(f"{data_dir}/{domain}.parquet").create_view(domain)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the cleaned tables and the wide table."""
    table = run_sql(data_dir, with_shared_definitions(sql))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, [row.values() for row in expected.to_pylist()])


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Iterable]
) -> None:
    """Assert that rows match in any order, allowing for floating-point rounding error."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under a directory, for detecting rewrites."""
    root = Path(str(directory).removeprefix("file:"))
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    data_files = (
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {str(path): (root / path).stat().st_mtime_ns for path in data_files}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
