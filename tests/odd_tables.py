"""Generate small raw tables dominated by edge cases. All names, numbers and corrupt records are synthetic.

Each year covers one scenario: 2010 has only candidates, 2014 has too many assets with null keys, 2018 violates
the value rules, 2022 passes every quality gate, and 2026 has votes but no candidates. The data is skewed: one
key accounts for a third of all fact rows.
"""

import datetime
import random
from pathlib import Path

from tallylake.domains import (
    ALLIANCES,
    ASSETS,
    CANDIDATES,
    COLUMNS,
    CORE_DOMAINS,
    EXPENSES,
    RECEIPTS,
    SEATS,
    VOTES,
)
from tests.downloads import make_download, write_downloads, make_zip
from tests.support import write_raw

_ROW_COUNTS = {
    CANDIDATES: 150,
    ASSETS: 150,
    VOTES: 700,
    EXPENSES: 900,
    RECEIPTS: 400,
    ALLIANCES: 30,
    SEATS: 40,
}
_KEYS = [*map(str, range(1, 61)), "110", "007", "", " 7", "#NE#", "\U0001d7d9", "１"]
_NULL_MARKERS = [None, "#NULO", "#NULO#", "#NE"]
_NAMES = [
    *(
        f"{first} {last}"
        for first in ("ANA", "JOÃO", "RUI", "BIA")
        for last in ("LIMA", "LIMAS", "MELO", "SÁ")
    ),
    *(
        "  ANA LIMA ",
        "ana lima",
        "ANA  LIMA",
        "ANA LIMA\xa0",
        "JOAO MELO",
        "",
        "  ",
        " #NULO ",
        'O "ZÉ"; FILHO',
    ),
]
_EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "-0,00",
        "0,005",
        "1,0049",
        ",5",
        "5,",
        "+7",
        " 12,5 ",
        "1e3",
        "2,5E-1",
        "10.50",
        " 12345678901234,56",
    ),
    *(
        "-1",
        "-3,00",
        "-1e0",
        "-0,3e1",
        "NaN",
        "Infinity",
        "7d",
        "0x10",
        "1.234,56",
        "\t5",
        "5\n",
        "",
        "-",
        "٣",
    ),
]
_EDGE_CASE_COUNTS = [
    "0",
    "+5",
    " 7 ",
    "007",
    "-1",
    "-3",
    "1.0",
    "1e2",
    "s/n",
    "\t4",
    "",
    "99999999999999999999",
    "٣",
]
_EDGE_CASE_DATES = [
    "31/09/2022",
    "5/9/2022",
    "29/02/2020",
    "29/02/2021",
    " 01/09/2022",
    "2022-09-01",
    "10/10/1582",
    "",
]
_CHOICES = {
    "nm_candidato": _NAMES,
    "sg_uf": ["SP"] * 12 + ["RJ"] * 4 + ["01", "", " SP", "#NE#", "a/b=c%20*", "São"],
    "ds_cargo": ["DEPUTADO FEDERAL"] * 9
    + ["DEPUTADO ESTADUAL"] * 4
    + ["SUPLENTE/SENADOR", "1º VICE", ""],
    "sg_partido": ["PA", "PA", "PB", "pb", "PC", ""],
    "ds_cor_raca": ["PRETA", "PARDA", "BRANCA", "#NE#"],
    "ds_genero": ["FEMININO", "MASCULINO", "MASCULINO", "feminino"],
    "nr_turno": ["1"] * 8
    + ["2", "2", "01", " 1", "+1", "1º", "1.0", "3", "4294967297"],
    "dt_nascimento": ["01/02/1970", "01/02/1970", "03/04/1980", "31/02/1970"],
    "ds_sit_tot_turno": [
        "ELEITO",
        "ELEITO POR QP",
        "NÃO ELEITO",
        "NÃO ELEITO",
        "SUPLENTE",
        "SUPLENTE",
        "eleito",
    ],
    "ds_fonte_receita": [
        "FUNDO ESPECIAL",
        "FUNDO PARTIDARIO",
        "OUTROS RECURSOS",
        "fundo especial",
    ],
    "ds_origem_receita": [
        "PARTIDO",
        *["PESSOA FISICA", "RECURSOS PROPRIOS", "OUTRO CANDIDATO"] * 3,
    ],
    "ds_origem_despesa": ["Fuel", "Print", "Rent", "Staff", "Travel", "Web", "web", ""],
    "ds_despesa": [
        "diesel",
        "DIESEL",
        'flyers; "A4"',
        "Straße",
        "STRASSE",
        "",
        "?!",
        "word " * 2000,
    ],
    "sq_candidato_doador": [*_KEYS, *["-1"] * 150, "999"],
    "nr_cpf_candidato": [
        *map(str, range(1000, 1900)),
        *["-4"] * 300,
        *["", "12 ", "٣"] * 30,
    ],
    "sq_despesa": list(map(str, range(400))),
    "qt_vaga": ["1", "2", "5", " 8 ", "0", "-1", "5000", "x"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write every raw table, plus download archives containing similar edge-case rows."""
    rng = random.Random(seed)
    for domain, count in _ROW_COUNTS.items():
        years = [2014, 2018, 2022, *{CANDIDATES: [2010], VOTES: [2026]}.get(domain, [])]
        rows = [_random_row(rng, domain, year) for year in years for _ in range(count)]
        rows += [
            row | {"ingestion_date": _random_ingestion_date(rng, row["ano"])}
            for row in rng.choices(rows[:20], k=30)
        ]
        rng.shuffle(rows)
        write_raw(output_dir / f"{domain}.parquet", domain, rows)
    write_downloads(output_dir, _random_downloads(rng))
    return str(output_dir)


def _random_row(rng: random.Random, domain: str, year: int) -> dict:
    values = {name: _random_value(rng, domain, year, name) for name in COLUMNS[domain]}
    return values | {"ano": year, "ingestion_date": _random_ingestion_date(rng, year)}


def _random_ingestion_date(rng: random.Random, year: int) -> datetime.date:
    return datetime.date(year, 10, 31) + datetime.timedelta(
        rng.choice([-30, -30, -7, 0, 1, 70])
    )


def _random_value(
    rng: random.Random, domain: str, year: int, column: str
) -> str | None:
    is_valid_year, roll = year == 2022, rng.random()
    if column == "sq_candidato":
        if roll < (0.2 if (domain, year) == (ASSETS, 2014) else 0.02):
            return rng.choice(_NULL_MARKERS)
        return rng.choice(
            _KEYS if domain == CANDIDATES else [*_KEYS[5:], "999", *["1"] * 30]
        )
    if is_valid_year and column == "nm_candidato":
        # An empty name would become null after a CSV round trip.
        return rng.choice(_NAMES) or " "
    if roll < 0.04:
        return rng.choice(_NULL_MARKERS)
    if column in _CHOICES:
        return rng.choice(_CHOICES[column])
    if column.startswith("vr_"):
        sign = "-" if roll > 0.95 and not is_valid_year else ""
        typical_value = rng.choice(
            ["100,00", f"{rng.randint(4, 3000)},{rng.randint(0, 99):02}"]
        )
        return rng.choice(_EDGE_CASE_AMOUNTS) if roll < 0.25 else sign + typical_value
    if column.startswith("qt_"):
        return rng.choice(_EDGE_CASE_COUNTS) if roll < 0.25 else str(rng.randint(1, 40))
    if column.startswith("dt_"):
        typical_value = f"{rng.randint(1, 30):02}/{rng.randint(8, 10):02}/{year}"
        return rng.choice(_EDGE_CASE_DATES) if roll < 0.15 else typical_value
    return str(rng.randint(1, 16 if column.startswith("nr_cpf_cnpj") else 4))


def _random_downloads(rng: random.Random) -> list[dict]:
    years, releases = (2014, 2018, 2022), (1, 2, 10)
    targets = [
        (domain, year, release)
        for domain in CORE_DOMAINS
        for year in years
        for release in releases
    ]
    downloads = []
    for domain, year, release in targets * 2:
        name = rng.choice(
            [
                "despesas_contratadas_BRASIL.csv",
                "dados/_Despesas_Contratadas [Brasil] é.CSV",
            ]
        )
        valid_zip = make_zip(
            {
                "leia.pdf": b"%PDF",
                "dados_SP.csv": b"A\n1\n",
                name: _random_national_file(rng, domain, year),
            }
        )
        content = rng.choice(
            [valid_zip] * 6
            + [valid_zip[:-30], b"<html>", make_zip({"dados_SP.csv": b""})]
        )
        downloads.append(
            make_download(
                len(downloads), content, domain, year, release, minute=rng.randint(0, 2)
            )
        )
    return downloads


def _random_national_file(rng: random.Random, domain: str, year: int) -> bytes:
    """Generate a CSV file with shuffled, inconsistently formatted headers, plus an unknown and a duplicate column.

    Files for 2014 also omit columns and may be empty or header-only.
    """
    columns = rng.sample(
        COLUMNS[domain], len(COLUMNS[domain]) - (3 if year == 2014 else 0)
    )
    header = [
        rng.choice([name, name.upper(), f" {name.replace('_', ' ').title()} "])
        for name in columns
    ]
    lines = [[*header, "VR_EXTRA", columns[0].upper()]]
    for _ in range(80):
        row = _random_row(rng, domain, year)
        lines.append(
            [row[name] for name in columns]
            + ["-9", "shadowed", "surplus"][: rng.randint(0, 3)]
        )
    if year == 2014:
        lines = lines[: rng.choice([0, 1, 50, 50])]
    line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    return line_ending.join(
        ";".join(map(_quote_csv_field, line)) for line in lines
    ).encode("iso-8859-1", "replace")


def _quote_csv_field(value: str | None) -> str:
    return (
        "" if value is None else '"' + value.replace('"', '""').replace("\n", " ") + '"'
    )
