"""Test archive builders and a sequential, pure-Python reference implementation of landing and parsing."""

import csv
import datetime
import io
import zipfile
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.domains import ALL_DOMAINS, CANDIDATES
from tests.support import write_raw

_SCHEMA = pa.schema(
    {
        "id_arquivo": pa.int64(),
        "id_remessa": pa.int64(),
        "dominio": pa.string(),
        "ano": pa.int32(),
        "ts_download": pa.timestamp("us", "UTC"),
        "conteudo": pa.binary(),
    }
)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive containing ``members`` in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_download(
    archive_id: int,
    content: bytes,
    domain: str = CANDIDATES,
    year: int = 2022,
    release: int = 1,
    minute: int = 0,
) -> dict:
    """Build a row for the archives table."""
    downloaded_at = datetime.datetime(year, 11, 1, 12, minute, tzinfo=datetime.UTC)
    return dict(
        zip(_SCHEMA.names, (archive_id, release, domain, year, downloaded_at, content))
    )


def write_downloads(
    output_dir: Path, downloads: list[dict], name: str = "arquivos_zip"
) -> str:
    """Write ``downloads`` to a Parquet file with the archives table schema and return its directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(downloads, _SCHEMA), output_dir / f"{name}.parquet"
    )
    return str(output_dir)


@dataclass(frozen=True)
class ExpectedLanding:
    """The expected result of landing one archive."""

    archive: int
    domain: str
    year: int
    release: int
    time: datetime.datetime
    status: str
    file_name: str | None = None
    content: bytes | None = None

    @property
    def lines(self) -> list[list[str]]:
        text = io.StringIO((self.content or b"").decode("iso-8859-1"), newline="")
        return [line for line in csv.reader(text, delimiter=";") if line]

    @property
    def header(self) -> list[str]:
        return next(iter(self.lines), [])

    @property
    def names(self) -> list[str]:
        return [field.strip().lower().replace(" ", "_") for field in self.header]

    @property
    def records(self) -> list[dict]:
        column_names = self.names
        padded_lines = (line + [""] * len(column_names) for line in self.lines[1:])
        return [
            {name: line[column_names.index(name)] or None for name in column_names}
            for line in padded_lines
        ]


def simulate_landing(data_dir: str, skip: bool = True) -> list[ExpectedLanding]:
    """Simulate landing a dataset's archives in download order. If ``skip``, skip those whose target already landed."""
    rows = pq.read_table(f"{data_dir}/arquivos_zip.parquet").to_pylist()
    landings, landed_targets = [], set()
    for row in sorted(rows, key=lambda row: (row["ts_download"], row["id_arquivo"])):
        target = (row["dominio"], row["ano"], row["id_remessa"])
        outcome = (
            ("skipped",)
            if skip and target in landed_targets
            else _unpack(row["conteudo"], row["dominio"])
        )
        landings.append(
            ExpectedLanding(row["id_arquivo"], *target, row["ts_download"], *outcome)
        )
        if outcome[0] == "landed":
            landed_targets.add(target)
    return landings


def write_unpacked_tables(data_dir: str, output_dir: Path) -> str:
    """Extract the records in a dataset's archives to raw tables so they can be queried with SQL."""
    landings = simulate_landing(data_dir)
    for domain in ALL_DOMAINS:
        domain_landings = [landing for landing in landings if landing.domain == domain]
        rows = [
            record | {"ano": landing.year}
            for landing in domain_landings
            for record in landing.records
        ]
        write_raw(output_dir / f"{domain}.parquet", domain, rows)
    return str(output_dir)


def _unpack(content: bytes, domain: str) -> tuple:
    keywords = (
        ["BRASIL", "DESPESAS_CONTRATADAS"]
        if domain == "prestacao_contas"
        else ["BRASIL"]
    )
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        for member in zip_file.infolist():
            name = member.filename.upper()
            if name.endswith(".CSV") and all(keyword in name for keyword in keywords):
                return "landed", member.filename.split("/")[-1], zip_file.read(member)
    except (zipfile.BadZipFile, zlib.error):
        return ("unreadable",)
    return ("no_member",)
