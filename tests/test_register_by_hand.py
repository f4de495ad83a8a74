"""Tests for ingestion and enrichment against hand-computed results."""

from datetime import date

from tests.support import sale, sold

DAY = date(2025, 1, 6)


def sheet(file_name: str, *rows: list | None) -> list[dict]:
    return [
        {"file_name": file_name, "sheet_name": "s", "cells": cells} for cells in rows
    ]


def test_headers_are_cleaned_numbered_renamed_and_dropped(run):
    header = [" Société ", None, "marque", "Marque", "date vente", "DATV", "Total"]
    assert run(
        "header_name_mapping",
        "col_no clean_name final_name",
        workbook_rows=sheet("a", header, ["x"]),
    ) == [
        (1, "SOCIT", "SOCIETE"),
        (2, "UNNAMED_1", None),
        (3, "MARQUE", "MARQUE"),
        (4, "MARQUE_1", None),
        (5, "DATE_VENTE", "DATV"),
        (6, "DATV", "DATV"),
        (7, "TOTAL", None),
    ]


def test_audit_attributes_duplicates_to_later_file(run):
    first = sheet("a", ["DATV", "MARQUE"], ["2025-01-06", "X"], ["2025-02-30", "X"])
    second = sheet(
        "b",
        ["MARQUE", "DATV"],
        ["X", "2025-01-06"],
        ["X", "2025-02-30"],
        ["Y", "2025-01-06 10:00"],
    )
    assert run("cleaning_audit", workbook_rows=first + second + sheet("c", None)) == [
        ("a", "s", 2, 0, 1, 1, DAY, DAY),
        ("b", "s", 3, 2, 0, 1, DAY, DAY),
        ("c", "s", 0, 0, 0, 0, None, None),
    ]


def test_upload_validation_requires_exact_headers_and_data_rows(run):
    required = ["CD_GENRE", "DATV", "MARQUE", "CD_TYP_CONS"]
    rows = (
        sheet("a", required, [])
        + sheet("b", ["datv", "MARQUE ", None], None)
        + sheet("c", required)
    )
    assert run(
        "annual_upload_validation",
        "file_name n_columns missing_columns status",
        workbook_rows=rows,
    ) == [
        ("a", 4, "", "accepted"),
        ("b", 3, "DATV, MARQUE, CD_TYP_CONS, CD_GENRE", "rejected"),
        ("c", 4, "", "empty"),
    ]


def test_sheet_parsing_skips_title_rows(run):
    rows = sheet(
        "Segmentation",
        ["Title"],
        [" cd_typ_cons", "Segment +", "SEGMENT"],
        ["k", "SUV-B"],
        ["", "x", "y"],
    )
    rows += sheet("year", ["CD_TYP_CONS"], ["other"])
    columns = "row_id cd_typ_cons segment sous_segment"
    assert run("titled_sheet_rows", columns, workbook_rows=rows) == [
        (3, "k", None, "SUV-B")
    ]


def test_column_coverage_passes_at_exactly_50_percent(run):
    rows = run(
        "column_coverage",
        "column_name coverage_pct passes",
        registrations=[sale(DAY, ville=""), sale(DAY)],
    )
    assert len(rows) == 20 and {
        ("ville", 50, True),
        ("marque", 0, False),
        ("datv", 100, True),
    } < set(rows)


def test_rows_differing_only_by_id_are_grouped_as_duplicates(run):
    registrations = [sale(DAY), sale(DAY, ville=""), sale(DAY), sale(DAY)]
    assert run("repeated_registrations", registrations=registrations) == [
        (1, 4, 3, DAY, None)
    ]


def test_feed_checks_count_every_row(run):
    feed = sold(2, DAY, delivery_id=1, reg_id=1) + [
        sale(None, reg_id=1, im_ri=20, march="vu, vp")
    ]
    feed += [sale(DAY, reg_id=9, im_ri=None, march="other")]
    assert run(
        "feed_domain_checks", registration_feed=feed, registrations=[sale(DAY)]
    ) == [(4, 1, 2, 1, 1, 2, 1, 1, 2, 1, 1, True)]


def test_market_is_resolved_from_first_available_source(run):
    genre_markets = [
        {"cd_genre_num": "12.0", "march_type": "Marché VU"},
        {"cd_genre_num": "12", "march_type": "VP"},
    ]
    registrations = [
        {"march": " ", "cd_genre": "12"},
        {"cd_genre": "12.00 "},
        {"usage_veh": "camion particulier"},
        {},
    ]
    assert run(
        "market_type_resolution",
        registrations=registrations,
        genre_markets=genre_markets,
    ) == [
        (1, None, "march"),
        (2, "VU", "genre"),
        (3, "VU", "usage"),
        (4, "AUTRE", "default"),
    ]


TYPE_CODES = [
    {"cd_typ_cons": "k1", "sous_segment": "SUV-A"},
    {"cd_typ_cons": " K1", "segment": "SUV", "sous_segment": "SUV-B"},
    {"cd_typ_cons": "k2", "sous_segment": "VAN-S"},
]
SWAPPED_SEGMENT_ROWS = [
    {"marque": "a", "modele": "m", "segment": "BERLINE-C", "sous_segment": "BERLINE"}
]
VEHICLES = [
    sale(DAY, cd_typ_cons=code, marque="A", typ_com=model)
    for code in ("K1", "k2")
    for model in ("M", "n")
]
SEGMENT_TABLES = {
    "registrations": VEHICLES,
    "type_codes": TYPE_CODES,
    "brand_models": SWAPPED_SEGMENT_ROWS,
}


def test_type_code_deduplication_prefers_first_row_with_segment(run):
    columns = "cd_typ_cons entry_id sous_segment n_entries"
    assert run("master_type_code_lookup", columns, type_codes=TYPE_CODES) == [
        ("K1", 2, "SUV-B", 2),
        ("K2", 3, "VAN-S", 1),
    ]


def test_hierarchy_repair_only_changes_lookup_with_swapped_columns(run):
    rows = run("segment_hierarchy_repair", **SEGMENT_TABLES)
    assert rows[::2] == [
        ("brand_models", 1, "BERLINE", "BERLINE-C", True),
        ("type_codes", 2, "SUV", "SUV-B", False),
    ]


def test_segment_lookup_falls_back_to_brand_and_model(run):
    assert run("segment_two_pass_lookup", **SEGMENT_TABLES) == [
        (1, "SUV", "SUV-B", 1),
        (2, "SUV", "SUV-B", 1),
        (3, "BERLINE", "BERLINE-C", 2),
        (4, None, None, 0),
    ]
    assert run("unlisted_type_codes", **SEGMENT_TABLES) == [("K2", 2, DAY, "BERLINE")]
    coverage = run(
        "lookup_coverage_by_year", brand_groups=[{"marque": "a"}] * 2, **SEGMENT_TABLES
    )
    assert coverage == [(2025, 4, 2, 1, 3, 75, 4, 0)]


def test_catch_all_group_is_replaced_by_distributor_main_group_or_brand(run):
    entries = [
        ("a", "Zeta", "D"),
        ("b", "Beta", "D"),
        ("c", " divers. ", "D"),
        ("é  x-1", "DIVER", "E"),
    ]
    groups = [
        dict(zip(("marque", "groupe", "distributeur"), entry)) for entry in entries
    ]
    registrations = [
        sale(DAY, marque=brand) for brand in ("A", "B", "C", "é  x-1", None)
    ]
    assert run(
        "brand_group_resolution",
        "reg_id groupe",
        registrations=registrations,
        brand_groups=groups,
    ) == [(1, "Zeta"), (2, "Beta"), (3, "Beta"), (4, "GROUPE__X1"), (5, "GROUPE_AUTRE")]


def test_categorical_mode_imputation_breaks_ties_by_smallest_value(run):
    registrations = [sale(DAY, ville=city) for city in ("b", "B", " nan", " nan", None)]
    assert run(
        "categorical_mode_fill",
        "reg_id ville marque n_filled",
        registrations=registrations,
    ) == [
        (1, "b", None, 0),
        (2, "B", None, 0),
        (3, "B", None, 1),
        (4, "B", None, 1),
        (5, "B", None, 1),
    ]


def test_numeric_columns_are_imputed_with_mode_and_median(run):
    rows = [("7.0", 4.0, 20), ("3", 9.0, 10), ("0", 0.0, 30), ("van", None, None)]
    registrations = [
        sale(DAY, cd_genre=genre, puissance=power, im_ri=code)
        for genre, power, code in rows
    ]
    assert run("numeric_value_fill", registrations=registrations) == [
        (1, 7, None, 4, 20, DAY),
        (2, 3, None, 9, 10, DAY),
        (3, 3, None, 6.5, 10, DAY),
        (4, 3, None, 6.5, 10, DAY),
    ]
