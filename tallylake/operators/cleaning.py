"""Parse raw string columns into typed values based on column naming conventions."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.domains import COUNT_PREFIX, MONEY_PREFIX
from tallylake.functions import parsing
from tallylake.functions.amounts import as_column, exact, excess_column_name


@dataclass(frozen=True)
class SourceConventions:
    """Null markers and parsing options for a source. Listed columns that are missing from a table are ignored."""

    text_markers: tuple[str, ...] = parsing.TEXT_MARKERS
    number_markers: tuple[float, ...] = parsing.NUMBER_MARKERS
    trimmed_columns: tuple[str, ...] = ("nm_candidato",)
    date_columns: tuple[str, ...] = ("dt_receita",)
    integer_columns: tuple[str, ...] = ("nr_turno",)


PUBLISHED_CONVENTIONS = SourceConventions()


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Normalize column names, keeping the first column when several normalize to the same name."""
    name_counts: Counter[str] = Counter()
    names, duplicates = [], []
    for name in map(parsing.normalize_name, raw.columns):
        # Normalized names contain no spaces, so a duplicate's temporary name cannot collide with them.
        names.append(f"{name} {name_counts[name]}" if name_counts[name] else name)
        if name_counts[name]:
            duplicates.append(names[-1])
        name_counts[name] += 1
    return raw if names == raw.columns else raw.toDF(*names).drop(*duplicates)


def clean(
    raw: DataFrame,
    conventions: SourceConventions = PUBLISHED_CONVENTIONS,
    exact_money: bool = False,
) -> DataFrame:
    """Normalize headers, replace null markers with nulls and parse string columns, without a shuffle.

    Amounts become doubles, or use the :func:`with_exact_money` representation if ``exact_money`` is set.
    """
    silver = clean_for_silver(raw, conventions)
    return with_exact_money(silver) if exact_money else without_exact_money(silver)


def clean_for_silver(
    raw: DataFrame, conventions: SourceConventions = PUBLISHED_CONVENTIONS
) -> DataFrame:
    """Clean rows into the silver schema, storing each amount as a double and as a decimal in ``exact_<column>``."""
    normalized = normalize_headers(raw)
    return _with_types(
        normalized.replace(dict.fromkeys(conventions.text_markers)), conventions
    )


def with_typed_numbers(silver: DataFrame) -> DataFrame:
    """Parse any amount, count or election round columns that other tools wrote to silver as strings."""
    return _with_types(silver, SourceConventions(trimmed_columns=(), date_columns=()))


def with_exact_money(silver: DataFrame) -> DataFrame:
    """Convert each amount to a decimal for aggregation, with an excess column for values that do not fit."""
    amount_exprs = {}
    existing_columns = set(silver.columns)
    for name in _money_columns(silver):
        if excess_column_name(name) not in existing_columns:
            # Fall back to the double for years that were written without the decimal column.
            decimal = F.coalesce(
                *(
                    exact(source)
                    for source in (_exact_column_name(name), name)
                    if source in existing_columns
                )
            )
            amount_exprs |= {
                name: decimal,
                excess_column_name(name): F.when(
                    decimal.isNull(), as_column(name).cast("double")
                ),
            }
    return (
        without_exact_money(silver.withColumns(amount_exprs))
        if amount_exprs
        else silver
    )


def without_exact_money(silver: DataFrame) -> DataFrame:
    """Drop the ``exact_<column>`` columns that silver adds to the source schema."""
    return silver.drop(*map(_exact_column_name, _money_columns(silver)))


def as_double(df: DataFrame, amount: str) -> Column:
    """Return a cleaned amount column as a double, from either the double or the exact representation."""
    source_columns = (
        name for name in (amount, excess_column_name(amount)) if name in df.columns
    )
    return F.coalesce(*(as_column(name).cast("double") for name in source_columns))


def _money_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(MONEY_PREFIX)]


def _exact_column_name(amount: str) -> str:
    return f"exact_{amount}"


def _with_types(df: DataFrame, conventions: SourceConventions) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    parsed_columns = {
        name: expr
        for name in string_columns
        if (expr := _parse_column(name, conventions)) is not None
    }
    amount_copies = {
        _exact_column_name(name): as_column(name)
        for name in string_columns
        if name.startswith(MONEY_PREFIX)
    }
    # Each exact column starts as a copy of the raw string and becomes a decimal after the amount is parsed.
    exact_columns = {
        exact_name: parsing.exact_money(exact_name, amount)
        for exact_name, amount in amount_copies.items()
    }
    return (
        df.withColumns(parsed_columns | amount_copies).withColumns(exact_columns)
        if parsed_columns
        else df
    )


def _parse_column(name: str, conventions: SourceConventions) -> Column | None:
    if name.startswith(MONEY_PREFIX):
        return parsing.parse_money(name, conventions.number_markers)
    if name.startswith(COUNT_PREFIX):
        return parsing.parse_integer(name)
    if name in conventions.integer_columns:
        return parsing.parse_integer(name, "int")
    if name in conventions.date_columns:
        return parsing.parse_day(name)
    if name in conventions.trimmed_columns:
        return F.trim(as_column(name))
    return None
