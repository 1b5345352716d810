"""Tests for parsing raw strings into typed values. The malformed values are synthetic."""

import datetime
import math
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallylake.functions import parsing
from tallylake.operators.cleaning import (
    SourceConventions,
    clean,
    normalize_headers,
    with_exact_money,
)
from tallylake.runtime.actions import create_local_df
from tests.support import assert_rows, session_settings

_INVALID_AMOUNTS = [
    "-1",
    "-3,00",
    " -1.0 ",
    "-10e-1",
    "1.234,56",
    "NaN",
    "Infinity",
    "1e400",
    "7d",
    "\t5",
    "5\n",
    "",
    "٣",
]
_VALID_AMOUNTS = {
    "1000,50": "1000.5",
    "10.5": "10.5",
    " +7 ": "7",
    ",5": "0.5",
    "5,": "5",
}
_VALID_AMOUNTS |= {"2,5E2": "250", "-1,004": "-1.004"}


def _parse_values(spark, parse, raw_values) -> dict:
    df = create_local_df(spark, [[text] for text in raw_values], "text string")
    return dict(df.select("text", parse("text")).collect())


@pytest.mark.parametrize(
    ("parse", "kind"),
    [(parsing.parse_money, float), (parsing.parse_exact_money, Decimal)],
)
def test_parse_money_accepts_only_finite_non_sentinel_numbers(spark, parse, kind):
    expected = dict.fromkeys([None, *_INVALID_AMOUNTS]) | {
        text: kind(value) for text, value in _VALID_AMOUNTS.items()
    }
    assert _parse_values(spark, parse, expected) == expected


def test_parse_exact_money_preserves_decimal_precision(spark):
    expected = {
        "99999999999999,99": Decimal("99999999999999.99"),
        " -99999999999999,99 ": Decimal("-99999999999999.99"),
        "0,00005": Decimal("0.0001"),
        "0e99": Decimal(0),
        "1e-9999": Decimal(0),
        "1e-10000": Decimal(0),
        "0e99999999999": Decimal(0),
        "1e30": None,
    }
    assert _parse_values(spark, parsing.parse_exact_money, expected) == expected


def test_parse_money_matches_python_float_on_short_strings(spark):
    def parse_with_python(text: str) -> float | None:
        try:
            number = float(text.replace(",", "."))
        except ValueError:
            return None
        return number if math.isfinite(number) and number not in (-1, -3) else None

    raw_values = [
        "".join(chars)
        for length in range(6)
        for chars in product("013,.-+e ", repeat=length)
    ]
    assert _parse_values(spark, parsing.parse_money, raw_values) == {
        text: parse_with_python(text) for text in raw_values
    }


def test_parse_integer_requires_ascii_digits_within_bigint_range(spark):
    expected = {"12": 12, " +007 ": 7, "-1": -1, "9223372036854775807": 2**63 - 1}
    expected |= dict.fromkeys(
        [
            "9223372036854775808",
            "1.204",
            "1e2",
            "1º",
            "\t4",
            "4\n",
            "- 1",
            "",
            "٣",
            None,
        ]
    )
    assert _parse_values(spark, parsing.parse_integer, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parse_day_requires_valid_day_first_dates_in_any_time_zone(spark, zone):
    expected = {
        "29/02/2020": datetime.date(2020, 2, 29),
        "30/12/2011": datetime.date(2011, 12, 30),
    }
    expected |= dict.fromkeys(
        [
            "29/02/2021",
            "31/09/2022",
            "5/9/2022",
            "01/09/2022 ",
            "01/01/0000",
            "2022-09-01",
            None,
        ]
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert _parse_values(spark, parsing.parse_day, expected) == expected


def test_normalizes_headers_and_keeps_first_duplicate_column(spark):
    raw_df = spark.sql(
        "SELECT 'a' AS ` NM Candidato `, 'b' AS SG_UF, 'c' AS nm_candidato, 'd' AS `Odd.Name`"
    )
    assert normalize_headers(raw_df).first().asDict() == {
        "nm_candidato": "a",
        "sg_uf": "b",
        "odd.name": "d",
    }


def test_infers_column_types_from_names(spark):
    columns = [
        "VR_X",
        "QT_X",
        "NR_TURNO",
        "DT_RECEITA",
        "DT_DESPESA",
        "NR_ZONA",
        "VR R$.Total",
    ]
    cleaned_df = clean(
        spark.range(1).select(
            *(F.lit("01").alias(name) for name in columns), F.lit(2022).alias("ano")
        )
    )
    dtypes = [dtype for _, dtype in cleaned_df.dtypes]
    assert dtypes == [
        "double",
        "bigint",
        "int",
        "date",
        "string",
        "string",
        "double",
        "int",
    ]
    assert_rows(cleaned_df, [(1.0, 1, 1, None, "01", "01", 1.0, 2022)])
    assert dict(with_exact_money(cleaned_df).dtypes)["vr_x"] == "decimal(28,4)"


def test_nullifies_only_exact_markers_and_trims_only_names(spark):
    raw_values = ["#NULO", "#NULO#", "#NE", "#NE#", " #NULO ", "-1", "  ", " \xa0ANA "]
    raw_df = create_local_df(
        spark,
        [(text, text) for text in raw_values],
        "nm_candidato string, sg_uf string",
    )
    non_null_rows = [
        ("#NE#", "#NE#"),
        ("#NULO", " #NULO "),
        ("-1", "-1"),
        ("", "  "),
        ("\xa0ANA", " \xa0ANA "),
    ]
    assert_rows(clean(raw_df), [(None, None)] * 3 + non_null_rows)


def test_supports_custom_source_conventions(spark):
    conventions = SourceConventions(
        text_markers=("#NE#",), number_markers=(0.0,), date_columns=("dt_despesa",)
    )
    raw_df = spark.sql(
        "SELECT '#NE#' AS sg_uf, '0,00' AS vr_a, '-1' AS vr_b, '02/10/2022' AS dt_despesa"
    )
    assert_rows(
        clean(raw_df, conventions), [(None, None, -1.0, datetime.date(2022, 10, 2))]
    )
