"""Zip archive source and the per-archive landing steps, which run on executors.

An archives DataFrame follows ``ARCHIVES_SCHEMA``. It may have a ``path`` column instead of ``conteudo`` (the zip
bytes), in which case archives are read directly from storage and can be of any size.
"""

import hashlib
import lzma
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.errors import MissingDataError
from tallylake.operators.joins import union_all
from tallylake.runtime.folders import is_hidden, qualify_path
from tallylake.sources.lake import list_years, table_path, year_path
from tallylake.sources.task_files import resolve_arrow_path

ARCHIVES_SCHEMA = "id_arquivo bigint, id_remessa bigint, dominio string, ano int, ts_download timestamp, conteudo binary"

# Keywords required in the upper-cased name of a national CSV file: one common, plus any domain-specific one.
NATIONAL_KEYWORD = "BRASIL"
DOMAIN_KEYWORDS = {"prestacao_contas": "DESPESAS_CONTRATADAS"}

_CHUNK_BYTES = 1 << 20
_MAX_NAME_LENGTH = 200
_STAGED_COLUMNS = (
    "status string, file_name string, file_bytes bigint, file_sha256 string, "
    "target_filled boolean, staged_path string, landed_path string"
)
_ZIP_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(
    spark: SparkSession, folder: str, domain: str, year: int, release: int = 0
) -> DataFrame:
    """List a directory's ``*.zip`` files, taking the release from ``id_remessa=`` partitions or else ``release``.

    File contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(folder)
    )
    return files.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("id_arquivo"),
        (F.col("id_remessa") if "id_remessa" in files.columns else F.lit(release))
        .cast("bigint")
        .alias("id_remessa"),
        F.lit(domain).alias("dominio"),
        F.lit(year).alias("ano"),
        F.col("modificationTime").alias("ts_download"),
        "path",
    )


def list_downloads(
    spark: SparkSession, downloads_dir: str, domains: Iterable[str]
) -> DataFrame:
    """List the given domains' ``*.zip`` files under a directory organized by domain and year, like a lake layer."""
    tables = {domain: table_path(downloads_dir, domain) for domain in domains}
    years = (
        (domain, year)
        for domain, table in tables.items()
        for year in list_years(spark, table)
    )
    if not (
        dfs := [
            list_archives(spark, year_path(tables[domain], year), domain, year)
            for domain, year in years
        ]
    ):
        raise MissingDataError(f"No downloads under {downloads_dir}")
    return union_all(dfs)


def target_folder(bronze: str, domain: str, year: int, release: int) -> str:
    """Return the bronze partition path for a release. The domain is escaped to prevent path traversal."""
    escaped = re.sub(
        r"^_|[^\w-]",
        lambda match: "%" + match[0].encode().hex("%"),
        domain,
        flags=re.ASCII,
    )
    return f"{year_path(table_path(bronze, escaped), year)}/id_remessa={release}"


def archive_id(landed_file: Column | str) -> Column:
    """Extract the source archive ID from the prefix of a landed file's name."""
    return F.regexp_extract(landed_file, r"/(-?\d+)-[^/]*$", 1).try_cast("bigint")


def stage_national_files(
    archives: DataFrame,
    bronze: str,
    staging: str,
    domain_keywords: Mapping[str, str] = DOMAIN_KEYWORDS,
    open_all: bool = False,
) -> DataFrame:
    """Stream each archive's national file into ``staging`` and return one metadata row per archive.

    ``status`` is ``ready``, ``unreadable``, ``no_member`` or, on storage errors, ``read_failed`` or
    ``write_failed``. An archive whose target already contains a file is ``skipped`` without being opened. With
    ``open_all`` it is opened anyway, and is ``ready`` if the existing file came from the same archive.
    """
    stager = _ArchiveStager(bronze, staging, dict(domain_keywords), open_all)
    return _with_arrow_columns(
        archives, stager.stage, _STAGED_COLUMNS, dropping=("conteudo", "path")
    )


def promote_staged_files(staged_df: DataFrame, bronze: str) -> DataFrame:
    """Move each ``ready`` row's staged file to its target and set ``status`` to ``landed`` or ``write_failed``."""

    def promote(rows: Iterable[dict]) -> Iterator[dict]:
        file_system, _ = resolve_arrow_path(bronze)
        for row in rows:
            yield {
                "status": (
                    _move(file_system, row)
                    if row["status"] == "ready"
                    else row["status"]
                )
            }

    return _with_arrow_columns(
        staged_df, promote, "status string", dropping=("status",)
    )


def inspect_targets(
    targets: DataFrame, bronze: str, with_file: bool = False
) -> DataFrame:
    """Add metadata on the files actually in bronze for each ``dominio``, ``ano`` and ``id_remessa`` row.

    ``data_files`` is the target's file count and ``file_sha256`` is the first file's checksum. With ``with_file``,
    that file's path is added as ``file``.
    """
    bronze = qualify_path(targets.sparkSession, bronze)

    def inspect(rows: Iterable[dict]) -> Iterator[dict]:
        file_system, root = resolve_arrow_path(bronze)
        for row in rows:
            files = _list_visible_files(
                file_system,
                target_folder(root, row["dominio"], row["ano"], row["id_remessa"]),
            )
            first = min(files, default=None)
            yield {
                "data_files": len(files),
                "file_sha256": first and _digest(file_system, first),
                "file": first,
            }

    return _with_arrow_columns(
        targets,
        inspect,
        "data_files int, file_sha256 string" + ", file string" * with_file,
    )


class _CorruptArchiveError(Exception):
    """Raised when the archive itself is corrupt, as opposed to a storage failure."""


class _StorageReadError(Exception):
    """Raised when reading from storage fails. The archive itself may be intact."""


class _StoredArchive:
    """File wrapper that distinguishes storage errors from zip corruption, which raises the same exception types."""

    def __init__(self, uri: str) -> None:
        with _wrap_storage_errors():
            file_system, path = resolve_arrow_path(uri)
            self._file = file_system.open_input_file(path)

    def __getattr__(self, name: str) -> object:
        return getattr(self._file, name)

    def read(self, size: int | None = None) -> bytes:
        """Read up to ``size`` bytes. Reads past EOF return no bytes, as they mean corruption, not a storage error."""
        with _wrap_storage_errors():
            return (
                self._file.read(size) if self._file.tell() < self._file.size() else b""
            )


@dataclass(frozen=True)
class _ArchiveStager:
    bronze: str
    staging: str
    domain_words: dict[str, str]
    open_all: bool

    def stage(self, archives: Iterable[dict]) -> Iterator[dict]:
        file_system, bronze = resolve_arrow_path(self.bronze)
        _, staging = resolve_arrow_path(self.staging)
        for archive in archives:
            target_dir = target_folder(
                bronze, archive["dominio"], archive["ano"], archive["id_remessa"]
            )
            existing_files = _list_visible_files(file_system, target_dir)
            result = {"status": "skipped"}
            if self.open_all or not existing_files:
                result = self._extract(
                    archive, file_system, f"{staging}/{uuid.uuid4().hex}", target_dir
                )
            if (
                existing_files
                and result["status"] == "ready"
                and result["landed_path"] not in existing_files
            ):
                result = {"status": "skipped"}
            yield {**result, "target_filled": bool(existing_files)}

    def _extract(
        self,
        archive: dict,
        file_system: fs.FileSystem,
        staged_path: str,
        target_dir: str,
    ) -> dict:
        try:
            with closing(_open_archive(archive)) as source:
                with _wrap_corruption_errors():
                    zip_file = zipfile.ZipFile(source)
                member = self._national_member(zip_file, archive["dominio"])
                if member is None:
                    return {"status": "no_member"}
                size, digest = _write(
                    _iter_member_chunks(zip_file, member), file_system, staged_path
                )
        except _CorruptArchiveError:
            return {"status": "unreadable"}
        except _StorageReadError:
            return {"status": "read_failed"}
        except OSError:
            return {"status": "write_failed"}
        file_name = posixpath.basename(member.filename)
        sanitized_name = re.sub(r"[^\w.-]", "_", file_name, flags=re.ASCII)[
            -_MAX_NAME_LENGTH:
        ]
        return {
            "status": "ready",
            "file_name": file_name,
            "file_bytes": size,
            "file_sha256": digest,
            "staged_path": staged_path,
            "landed_path": f"{target_dir}/{archive['id_arquivo']}-{sanitized_name}",
        }

    def _national_member(
        self, zip_file: zipfile.ZipFile, domain: str
    ) -> zipfile.ZipInfo | None:
        keywords = (NATIONAL_KEYWORD, self.domain_words.get(domain, ""))
        csv_members = (
            member
            for member in zip_file.infolist()
            if member.filename.upper().endswith(".CSV")
        )
        return next(
            (
                member
                for member in csv_members
                if all(kw in member.filename.upper() for kw in keywords)
            ),
            None,
        )


def _open_archive(archive: dict) -> pa.NativeFile | _StoredArchive:
    return (
        pa.BufferReader(archive["conteudo"])
        if "conteudo" in archive
        else _StoredArchive(archive["path"])
    )


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise _StorageReadError from error


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _ZIP_CORRUPTION_ERRORS as error:
        raise _CorruptArchiveError from error


def _iter_member_chunks(
    zip_file: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    with _wrap_corruption_errors(), zip_file.open(member) as stream:
        yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")


def _write(
    chunks: Iterator[bytes], file_system: fs.FileSystem, path: str
) -> tuple[int, str]:
    digest = hashlib.sha256()
    with file_system.open_output_stream(path) as sink:
        for chunk in chunks:
            digest.update(chunk)
            sink.write(chunk)
        return sink.tell(), digest.hexdigest()


def _digest(file_system: fs.FileSystem, path: str) -> str:
    with file_system.open_input_stream(path) as source:
        return hashlib.file_digest(source, "sha256").hexdigest()


def _move(file_system: fs.FileSystem, row: dict) -> str:
    try:
        if not file_system.get_file_info(row["landed_path"]).is_file:
            file_system.create_dir(posixpath.dirname(row["landed_path"]))
            file_system.move(row["staged_path"], row["landed_path"])
    except OSError:
        # Another attempt of the same task may have already moved the file.
        if not file_system.get_file_info(row["landed_path"]).is_file:
            return "write_failed"
    return "landed"


def _list_visible_files(file_system: fs.FileSystem, folder: str) -> list[str]:
    if file_system.get_file_info(folder).type != fs.FileType.Directory:
        return []
    entries = file_system.get_file_info(fs.FileSelector(folder))
    return [
        entry.path
        for entry in entries
        if entry.is_file and not is_hidden(entry.base_name)
    ]


def _with_arrow_columns(
    df: DataFrame,
    func: Callable[[Iterable[dict]], Iterator[dict]],
    columns: str,
    dropping: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``func`` to the rows of each Arrow batch and append its output as ``columns``."""
    retained_fields = [field for field in df.schema if field.name not in dropping]
    added_schema = StructType.fromDDL(columns)
    retained_cols = [field.name for field in retained_fields]
    arrow_schema = to_arrow_schema(added_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))
            new = pa.RecordBatch.from_pylist(list(func(rows)), arrow_schema)
            yield pa.record_batch(
                batch.select(retained_cols).columns + new.columns,
                retained_cols + new.schema.names,
            )

    return df.mapInArrow(map_batches, StructType(retained_fields + added_schema.fields))
