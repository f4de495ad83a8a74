"""Tests for the audit outputs that record imputed values and lookup refresh changes."""

import re
from datetime import date

import pytest

from platemart.errors import InputError
from platemart.plans.enrichment.enriched import ENRICHED_COLUMNS
from platemart.plans.enrichment.fill_log import filled_cell_log, filled_label_shares
from platemart.plans.enrichment.lookup_refresh import segment_lookup_refresh
from platemart.plans.enrichment.segments import master_type_code_lookup
from platemart.sources.outputs import OutputFolder
from tests.support import (
    make_input_table,
    get_query_plan,
    write_input_tables,
    report,
    sale,
    read_pandas_table,
    to_sorted_tuples,
    spy_on,
)

DAY = date(2025, 3, 1)


def test_logs_only_imputed_cells(spark, tmp_path):
    complete_row = sale(DAY, typ_com="M", cd_genre="12.0", puissance=6.0, date_mec=DAY)
    registrations = [
        complete_row,
        complete_row
        | {
            "typ_com": " nan",
            "cd_genre": "van",
            "puissance": 0.0,
            "im_ri": 7,
            "date_mec": None,
        },
    ]
    log_df = filled_cell_log(
        spark,
        write_input_tables(tmp_path / "data", registrations=registrations),
        str(tmp_path),
    )
    assert to_sorted_tuples(log_df) == [
        (2, "date_mec", "datv", None, None, None, None, DAY),
        (2, "genre", "mode", "van", None, None, 12, None),
        (2, "im_ri", "mode", None, 7, None, 10, None),
        (2, "modele", "mode", " nan", None, "M", None, None),
        (2, "puissance", "median", None, 0, None, 6, None),
    ]
    counts, shares = report(tmp_path, "filling").values()
    assert (counts["modele"], shares["modele"], shares["ville"]) == (1, 50, 0)
    assert set(read_pandas_table(tmp_path, "enriched_registrations").columns) == set(
        ENRICHED_COLUMNS
    )


def test_log_codegen_methods_stay_within_jit_size_limit(
    spark, tmp_path, setting, monkeypatch
):
    string_columns = "cd_typ_cons marque typ_com cd_genre usage_veh energie cd_ville ville societe".split()
    data_dir = write_input_tables(
        tmp_path,
        registrations=[sale(DAY, puissance=6.0, **dict.fromkeys(string_columns, "12"))],
        type_codes=[
            {
                "sheet_name": "s",
                "cd_typ_cons": "12",
                "segment": "SUV",
                "sous_segment": "SUV-B",
            }
        ],
        brand_groups=[{"marque": "12", "groupe": "G", "distributeur": "D"}],
        brand_origins=[{"marque": "12", "pays_dorigine": "P", "continent": "C"}],
    )
    # Disable AQE: an adaptive plan does not expose generated code until it executes.
    setting("spark.sql.adaptive.enabled", False)
    write_calls = spy_on(monkeypatch, OutputFolder, "write")
    filled_cell_log(spark, data_dir)
    (log_df,) = (df for _, name, df, *_ in write_calls if name == "filled_cell_log")
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(-?\d+)", get_query_plan(log_df, "codegen")
        )
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000


def test_proposals_add_new_codes_without_overwriting_existing_entries(spark, tmp_path):
    header = ["CD_TYP_CONS", "SEGMENT", "SOUS SEGMENT"]
    proposal_cells = [
        ["New"],
        header,
        ["a", "VAN", "VAN-L"],
        ["b", None, "X"],
        [" b ", "VAN", "VAN-S"],
        ["B", "BUS", ""],
    ]
    sheet_rows = [
        {"file_name": "Segmentation.xlsx", "sheet_name": "new", "cells": cells}
        for cells in proposal_cells
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        registrations=[sale(DAY, cd_typ_cons=code) for code in ("A", "B", "C", None)],
        type_codes=[
            {
                "sheet_name": "s",
                "cd_typ_cons": "A",
                "segment": "SUV",
                "sous_segment": "SUV-B",
            }
        ],
        workbook_rows=[
            *sheet_rows,
            {
                "file_name": "Segmentation.xlsx",
                "sheet_name": "bare",
                "cells": ["C", "SUV"],
            },
        ],
    )
    changed_df = segment_lookup_refresh(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(changed_df) == [
        (2, DAY, "B", None, None, 0, "VAN", "VAN-S", 1, 5)
    ]
    metrics = report(tmp_path, "lookup_refresh")
    assert (
        metrics["old_segment_pct_after_models"],
        metrics["new_segment_pct_after_type_codes"],
    ) == (25, 50)
    assert list(read_pandas_table(tmp_path, "skipped_proposal_sheets").sheet_name) == [
        "bare"
    ]
    assert len(read_pandas_table(tmp_path, "restated_segments")) == 4
    master_df = master_type_code_lookup(spark, str(tmp_path))
    assert to_sorted_tuples(master_df, "cd_typ_cons", "segment") == [
        ("A", "SUV"),
        ("B", "VAN"),
    ]
    with pytest.raises(InputError, match="in place"):
        segment_lookup_refresh(spark, data_dir, data_dir)


def test_imputation_inflates_top_label_by_volume_of_imputed_rows(spark, tmp_path):
    sales = [
        (2024, "A", 6.0),
        (2024, " a", 1.5),
        (2024, "B", 2.5),
        (2024, "nan", 10.0),
        (2025, None, -1.0),
    ]
    table = make_input_table(
        "registrations",
        [sale(date(year, 1, 1), marque=brand) for year, brand, _ in sales],
    )
    data_dir = write_input_tables(
        tmp_path,
        registrations=table.append_column("ventes", [[volume for *_, volume in sales]]),
    )
    brand_shares_df = (
        filled_label_shares(spark, data_dir)
        .where("column_name = 'marque'")
        .drop("column_name")
    )
    assert to_sorted_tuples(brand_shares_df) == [
        (2024, "A", 7.5, 10, 0.875, 0.75),
        (2025, "A", 0, -1, None, None),
    ]
