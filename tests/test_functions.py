"""Tests for column functions on hand-picked values. The malformed strings are synthetic."""

from datetime import date

import pytest

from platemart.functions import dates, formats, markets, numeric, parsing, text
from platemart.settings import Study
from platemart.sources.literals import create_literal_df

TEXT_CASES = [
    (text.trimmed, {"\t a b\xa0\n": "a b", "\N{IDEOGRAPHIC SPACE}": "", None: None}),
    (text.code_key, {" 12.00 ": "12", "120": "120", "1.05": "1.05", "a.0": "A"}),
    (
        text.label,
        {
            " élan\t": "ÉLAN",
            "(Vide) ": None,
            "0.0": None,
            "0.00": "0.00",
            "nana": "NANA",
            " ": None,
        },
    ),
    (text.category, {"suv": "SUV", "nan": "UNKNOWN", None: "UNKNOWN"}),
    (
        text.is_missing,
        {
            "": True,
            "\xa0vide": True,
            "unKnown\n": True,
            "no ne": False,
            " velmora": False,
        },
    ),
    (
        text.identifier,
        {"Société": "SOCIT", " Cd  Typ ": "CD__TYP", "MARQUE.1": "MARQUE1"},
    ),
    (text.loose_key, {" Sous _segment": "SOUSSEGMENT"}),
    (text.without_remark, {"A (b) c (d) e": "A e", " A (open": "A (open", "(all)": ""}),
    (
        markets.market_of,
        {"vu (ex VP)": "VU", "Marché Vp": "VP", "V P": None, None: None},
    ),
    (
        parsing.parse_number,
        {
            " -1.5\t": -1.5,
            "7.": 7.0,
            "1,5": None,
            "1e3": None,
            "NaN": None,
            "5d": None,
            ".": None,
        },
    ),
    (
        lambda column: parsing.parse_number(column, decimal_comma=True),
        {"1,5": 1.5, "1,000.5": None},
    ),
    (parsing.parse_code, {"10.5": 10, "19.5": 20, "9" * 12: None}),
    (
        parsing.parse_date,
        {
            " 2024-02-29 10:00": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-9": None,
            "0000-01-01": None,
        },
    ),
]

NUMBER_CASES = [
    (
        formats.compact_text,
        {
            999: "999",
            1000: "1.0K",
            1150: "1.2K",
            1_250_000: "1.3M",
            -2500: "-2.5K",
            None: None,
        },
    ),
    (
        lambda value: formats.format_percent(value, signed=True),
        {12.34: "+12.3%", -1: "-1.0%", None: None},
    ),
    (
        formats.accuracy_status,
        {14.9: "reached", 14.9999999: "close", 20: "missed", None: None},
    ),
    (formats.error_band, {0.099: "good", 0.1: "fair", 0.15: "poor", None: None}),
    (numeric.snap, {1e-10: 0.0, -1e-10: 0.0, 1e-8: 1e-8, None: None}),
    (numeric.at_least, {-1: 0.0, 2: 2.0, None: None}),
    (
        lambda denominator: numeric.ratio("1", denominator, default=0.5),
        {4: 0.25, 0: 0.5},
    ),
]

DATE_CASES = [
    (
        dates.season,
        {
            date(2025, 12, 1): "hiver",
            date(2025, 3, 1): "printemps",
            date(2025, 11, 30): "automne",
        },
    ),
    (
        lambda day: dates.split_name(day, Study(first_year=2020, test_year=2022)),
        {
            date(2019, 12, 31): None,
            date(2020, 1, 1): "train",
            date(2022, 1, 1): "test",
            date(2023, 1, 1): None,
        },
    ),
]


@pytest.mark.parametrize(
    ("kind", "function", "expected"),
    [
        (kind, *case)
        for kind, cases in [
            ("string", TEXT_CASES),
            ("double", NUMBER_CASES),
            ("date", DATE_CASES),
        ]
        for case in cases
    ],
)
def test_column_function_returns_expected_values(spark, kind, function, expected):
    input_df = create_literal_df(
        spark, [(value,) for value in expected], f"value {kind}"
    )
    assert dict(input_df.select("value", function("value")).collect()) == expected


@pytest.mark.parametrize(
    "settings", [{"horizon": 0}, {"horizon": 13}, {"first_year": 2024}]
)
def test_study_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Study(**settings)
