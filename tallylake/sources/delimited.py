"""Reader for semicolon-delimited ISO-8859-1 files whose headers may differ.

Spark's CSV reader applies one file's header to all files by position, which silently misaligns columns
under schema drift. This module reads fields by position in a single splittable scan, then uses each file's
own header to map positions to columns.
"""

import csv
import io
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.parsing import normalize_name
from tallylake.runtime.settings import batched_listing
from tallylake.runtime.workspace import materialize
from tallylake.sources.task_files import list_files, resolve_arrow_path

# CSV dialect of the source files.
ENCODING = "ISO-8859-1"
SEPARATOR = ";"
QUOTE = '"'

_READER_OPTIONS = {
    "header": True,
    "encoding": ENCODING,
    "sep": SEPARATOR,
    "quote": QUOTE,
    "escape": QUOTE,
    # The default is NUL, which would be stripped from quoted fields. U+FFFF cannot occur in ISO-8859-1.
    "charToEscapeQuoteEscaping": "\uffff",
}

# Spark's CSV reader treats lines containing only these characters as blank.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


class _ColumnPositions(NamedTuple):
    """A column's positions across file headers, and whether it is present in every header."""

    positions: list[int]
    everywhere: bool


class DelimitedFiles:
    """Reads all files under ``paths``. ``options`` control file discovery: ``basePath``, ``recursiveFileLookup``."""

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], **options: str | bool
    ) -> None:
        self._spark = spark
        self._paths = list(paths)
        self._options = options

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file that has a header, with columns ``file``, ``raw_names`` and normalized ``names``."""
        header_udf = F.pandas_udf(
            _read_headers, "raw_names array<string>, names array<string>"
        )
        files = list_files(self._spark, self._paths)
        headers = files.select(
            "file", header_udf.asNondeterministic()("file").alias("header")
        )
        return materialize(
            headers.select("file", "header.*").where(F.size("names") > 0)
        )

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read all records as string columns, followed by the partition columns, ``file`` and ``file_modified``.

        Columns are matched by normalized name. Duplicate names resolve to the first occurrence, and columns missing
        from a file are null. If ``columns`` is omitted, the union of all header columns is returned.
        """
        layout = self._layout(columns)
        df = self._scan(
            width=max((max(entry.positions) for entry in layout.values()), default=0)
        )
        passthrough_cols = [
            name for name in df.columns if not name.startswith("_field")
        ]
        if columns is None:
            columns = [name for name in layout if name and name not in passthrough_cols]

        value_exprs, index_exprs = [], []
        for name in columns:
            positions, in_all_files = layout.get(name, _ColumnPositions([], False))
            fields = [f"_field{position}" for position in positions]
            if not fields:
                value = F.lit(None).cast("string")
            elif in_all_files and len(fields) == 1:
                value = F.col(fields[0])
            else:
                # Select per file from the column's candidate fields, so only those fields need to be parsed.
                index_col = f"_choice{len(index_exprs)}"
                index_exprs.append(
                    _find_header_position(name, positions).alias(index_col)
                )
                value = F.elt(index_col, *fields)
            value_exprs.append(value.alias(name))
        if index_exprs:
            df = df.join(self.headers.select("file", *index_exprs), "file")
        return df.select(*value_exprs, *passthrough_cols)

    def digests(self) -> DataFrame:
        """Return each record's ``file`` and a SHA-256 ``digest`` of its values, keyed by normalized column name.

        Records with equal values in every column have the same digest. Missing columns are treated as null.
        """
        width = self.headers.agg(F.max(F.size("names"))).first()[0] or 1
        names = F.array_sort(F.array_distinct("names"))
        positions = F.transform(
            names, lambda name: F.array_position("names", name).cast("int")
        )
        df = self._scan(width).join(
            self.headers.select("file", names.alias("own"), positions.alias("at")),
            "file",
        )
        fields = [f"_field{position}" for position in range(1, width + 1)]
        pairs = F.zip_with(
            "own", "at", lambda name, position: F.array(name, F.elt(position, *fields))
        )
        non_null_pairs = F.filter(pairs, lambda pair: pair[1].isNotNull())
        return df.select(
            "file", F.unhex(F.sha2(F.to_json(non_null_pairs), 256)).alias("digest")
        )

    def _layout(self, columns: Sequence[str] | None) -> dict[str, _ColumnPositions]:
        """Map each column to its positions, in header order. Only this small aggregate is collected to the driver."""
        names = (
            F.array_distinct("names")
            if columns is None
            else F.array_intersect("names", F.lit(list(columns)))
        )
        # Append a null name to every header so that the null group gives the total file count.
        exploded_df = self.headers.select(
            "names", F.explode(F.array_append(names, None)).alias("name")
        )
        positions = F.sort_array(
            F.collect_set(F.array_position("names", F.col("name")))
        )
        stats_df = exploded_df.groupBy("name").agg(
            positions.alias("positions"), F.count("*").alias("files")
        )
        stats_by_name = {row.name: row for row in stats_df.collect()}
        total_files = stats_by_name.pop(None).files if stats_by_name else 0
        sorted_stats = sorted(
            stats_by_name.values(), key=lambda row: (row.positions, row.name)
        )
        return {
            row.name: _ColumnPositions(row.positions, row.files == total_files)
            for row in sorted_stats
        }

    def _scan(self, width: int) -> DataFrame:
        # Declare one extra field that is never selected. Column pruning then makes the parser select by position
        # instead of treating short and long records as malformed, which would be far slower.
        schema = ", ".join(
            f"_field{position} string" for position in range(1, width + 2)
        )
        with batched_listing(self._spark):
            df = self._spark.read.options(**_READER_OPTIONS, **self._options).csv(
                self._paths, schema
            )
        return df.withColumns(
            {
                "file": F.col("_metadata.file_path"),
                "file_modified": F.col("_metadata.file_modification_time"),
            }
        )


def _find_header_position(name: str, positions: Sequence[int]) -> Column:
    """Return the 1-based index into ``positions`` of the column's header position, or null if it is missing."""
    entries = ", ".join(
        f"{position}L, {index}" for index, position in enumerate(positions, start=1)
    )
    return F.try_element_at(F.expr(f"map({entries})"), F.array_position("names", name))


def _read_headers(files: pd.Series) -> pd.DataFrame:
    raw_names = [_read_first_record(unquote(file)) for file in files]
    names = [[normalize_name(name) for name in header] for header in raw_names]
    return pd.DataFrame({"raw_names": raw_names, "names": names})


def _read_first_record(uri: str) -> list[str]:
    file_system, path = resolve_arrow_path(uri)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), encoding=ENCODING
    ) as lines:
        first_line = next(
            (line.rstrip("\n") for line in lines if line.strip(_TRIM_CHARS)), ""
        )
    csv.field_size_limit(max(csv.field_size_limit(), len(first_line)))
    return next(csv.reader([first_line], delimiter=SEPARATOR, quotechar=QUOTE))
