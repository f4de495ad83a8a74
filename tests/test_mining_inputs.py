"""Tests for itemset mining on baskets of any width and CSV files with arbitrary schemas."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pytest import approx

from platemart import cli
from platemart.errors import InputError
from platemart.operators.inference import infer_types
from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.operators.wide_baskets import find_wide_frequent_itemsets
from platemart.plans.mining import own_files
from platemart.plans.mining.own_files import SalesFile, csv_mining_run
from platemart.sources import csv_folder
from platemart.sources.csv_files import read_inferred_csv, read_raw_csv_table
from platemart.sources.literals import create_literal_df
from tests.support import (
    get_query_plan,
    to_pandas_df,
    report,
    sale,
    append_csv_rows,
    read_pandas_table,
    to_sorted_tuples,
    spy_on,
)


def mine_itemsets(
    spark, baskets: list[list], min_support: float, max_items: int | None
) -> dict[tuple, int]:
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_wide_frequent_itemsets(
        create_literal_df(spark, rows, "basket int, item string"),
        min_support,
        max_items,
    )
    return {
        tuple(row["items"]): row["n_baskets"]
        for row in itemsets_df.toArrow().to_pylist()
    }


def reference_itemsets(
    baskets: list[list], min_count: int, max_items: int
) -> dict[tuple, int]:
    deduped_baskets = [sorted(set(basket) - {None}) for basket in baskets]
    counts = Counter(
        subset
        for basket in deduped_baskets
        for size in range(1, max_items + 1)
        for subset in combinations(basket, size)
    )
    return {subset: n for subset, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_wide_basket_itemsets_match_brute_force(spark, setting, broadcast_bytes):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    rng = random.Random(0)
    items = [f"é{i}" for i in range(45)]
    narrow_baskets = [
        rng.choices(items, range(45), k=rng.randint(1, 6)) + [None] for _ in range(4800)
    ]
    baskets = narrow_baskets + [rng.sample(items, 30) for _ in range(200)]
    expected = reference_itemsets(baskets, min_count=70, max_items=3)
    assert (
        mine_itemsets(spark, baskets, 0.014, 3) == expected and 70 in expected.values()
    )
    assert 100 < sum(len(subset) == 3 for subset in expected) < 10_000


def test_max_items_limits_itemset_size_when_all_items_co_occur(spark):
    itemsets = mine_itemsets(spark, [list(map(str, range(100)))] * 3, 1, 3)
    assert Counter(map(len, itemsets)) == {1: 100, 2: 4950, 3: 161_700} and set(
        itemsets.values()
    ) == {3}


def test_finds_itemsets_of_all_sizes_without_max_items(spark):
    rng = random.Random(1)
    baskets = [rng.sample("abcdefghij", rng.randint(1, 9)) for _ in range(100)]
    expected = reference_itemsets(baskets, min_count=7, max_items=10)
    assert (
        mine_itemsets(spark, baskets, 0.07, None) == expected
        and max(map(len, expected)) > 4
    )


def test_assortment_rules_count_each_company_and_quarter_once(run):
    assortments = [
        ("S", 1, "A"),
        ("S", 3, " b"),
        ("S", 3, "B"),
        ("S", 4, "A"),
        ("S", 4, "B"),
        ("S", 5, "C"),
    ]
    assortments += [("T", 1, "C"), ("T", 1, "nan"), ("U", 1, "0"), (None, 1, "A")]
    registrations = [
        sale(date(2025, month, 1), societe=company, typ_com=model)
        for company, month, model in assortments
    ]
    assert run("company_assortment_rules", registrations=registrations) == [
        ("A", "", "B", 2, 0.666667, 1, 1.5),
        ("A", "C", "B", 1, 0.333333, 1, 1.5),
        ("B", "", "A", 2, 0.666667, 1, 1.5),
        ("B", "C", "A", 1, 0.333333, 1, 1.5),
    ]


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    header = ["whole", "part", "late word", "truth", "day", "huge", "blank"]
    rows = [[" 07", "1", "1", "True", "2025-01-02 10:00", "1", ""]] * 3000
    append_csv_rows(
        tmp_path / "any.csv",
        [header, *rows, ["NA", "2.5e-1", "n/d", "false", "soon", "9" * 20, ""]],
    )
    df = read_inferred_csv(spark, str(tmp_path / "any.csv"), date_columns=["day"])
    assert df.dtypes == list(
        zip(
            header,
            ["bigint", "double", "string", "boolean", "date", "double", "string"],
        )
    )
    assert to_sorted_tuples(df.distinct()) == [
        (None, 0.25, "n/d", False, None, 1e20, None),
        (7, 1, "1", True, date(2025, 1, 2), 1, None),
    ]


@pytest.mark.parametrize(
    ("header", "cells", "periods"),
    [
        (
            ["Date", "DATE"],
            [["2020-01-01", "2025-02-09"], ["2020-01-01", "?"]],
            [date(2025, 2, 1)],
        ),
        (
            ["MONTH", "YEAR", "date"],
            [["03", "2025.0", ""], [13, 2025, ""]],
            [date(2025, 3, 1)],
        ),
        (["MONTH", "PERIOD"], [[1, "01"], [2, "1"], [3, ""]], [1, 1]),
        (["YEAR"], [[2024], [2025]], [0, 0]),
    ],
)
def test_period_is_derived_from_first_matching_column_layout(
    spark, tmp_path, header, cells, periods
):
    append_csv_rows(
        tmp_path / "a.csv",
        [
            ["CD_TYPE", "TYPE", "qty", "VOL", *header],
            *(["x", "007", 1, 2, *period_cells] for period_cells in cells),
        ],
    )
    sales_df = SalesFile(
        read_raw_csv_table(spark, str(tmp_path / "a.csv")), "a"
    ).lines()
    assert to_sorted_tuples(sales_df, "type_value", "volume", "period") == [
        ("007", 2, period) for period in periods
    ]


def test_missing_volume_column_raises_error_listing_headers(spark, tmp_path):
    append_csv_rows(tmp_path / "sales_files/a.csv", [["TYPE", "Qty"], ["x", 1]])
    with pytest.raises(InputError, match="no volume column .* among: TYPE, Qty"):
        csv_mining_run(spark, str(tmp_path))


def test_cli_clusters_and_mines_external_csv(spark, tmp_path, monkeypatch):
    rng, rows = random.Random(2), [
        ["", "2025-01-01", 1, 5],
        ["01", "2025-01-01", 1, "n/d"],
    ]
    for type_code in ("01", "1", "2", "3", "4", "5"):
        for month in range(1, 13):
            is_peak_month = (month in (6, 7, 8)) == (type_code < "3")
            rows += [
                [
                    type_code,
                    date(2025, month, 1),
                    month,
                    round(rng.uniform(-1, 1), 2) + 20 * is_peak_month,
                ]
            ] * 2
    append_csv_rows(
        tmp_path / "foreign.csv",
        [["TYPE", "Date", "MOIS", "qty"], *rows],
        delimiter=";",
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    argv = [
        "mine",
        str(tmp_path / "foreign.csv"),
        "--output",
        str(tmp_path),
        "--k-max",
        "4",
        "--separator",
        ";",
    ]
    assert cli.main(argv) == 0

    clusters = read_pandas_table(tmp_path, "type_code_clusters").set_index("type_value")
    assert sorted(map(sorted, clusters.groupby("cluster_id").groups.values())) == [
        ["01", "1", "2"],
        ["3", "4", "5"],
    ]
    assert clusters.total["01"] == approx(
        sum(row[3] for row in rows[2:] if row[0] == "01")
    )
    assert report(tmp_path, "type_code_clusters")["k"] == 2 and set(
        read_pandas_table(tmp_path, "cluster_volumes").annee
    ) == {2025}
    column_types = read_pandas_table(tmp_path, "column_types").sort_values("position")
    assert list(column_types.inferred_type) == ["bigint", "date", "bigint", "string"]
    itemset_counts = (
        read_pandas_table(tmp_path, "line_itemsets").set_index("itemset").n_baskets
    )
    assert (
        itemset_counts["TYPE=01"],
        itemset_counts["SAISON=ete + TYPE=1"],
        itemset_counts["VENTES_NIVEAU=faible"],
    ) == (25, 6, 36)
    assert (
        len(read_pandas_table(tmp_path, "line_rules"))
        > len(read_pandas_table(tmp_path, "top_line_rules"))
        == 15
    )


def test_skips_rule_mining_for_files_without_periods_or_rows(spark, tmp_path, caplog):
    append_csv_rows(
        tmp_path / "sales_files/flat.csv", [["TYPE", "VOL"], ["a", 1], ["b", 1]]
    )
    append_csv_rows(tmp_path / "sales_files/none.csv", [["TYPE", "VOL"]])
    result = to_pandas_df(csv_mining_run(spark, str(tmp_path)), "type_value")
    assert result[["source", "type_value", "total", "k"]].values.tolist() == [
        ["flat", "a", 1, 1],
        ["flat", "b", 1, 1],
    ]
    assert caplog.text.count("rule mining is skipped") == 2


def test_manifest_scan_uses_hash_aggregate_without_sort(spark, tmp_path, monkeypatch):
    append_csv_rows(tmp_path / "a.csv", [["TYPE", "VOL"], ["a", 1]])
    materialize_calls = spy_on(monkeypatch, csv_folder, "materialize")
    read_raw_csv_table(spark, str(tmp_path / "a.csv"))
    first_stage = (
        get_query_plan(*materialize_calls[0])
        .partition("FileScan text")[0]
        .rpartition("Exchange")[2]
    )
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_each_numeric_column_is_parsed_once(spark, tmp_path, monkeypatch):
    rows = [
        [2025, 3, "a", "1e2"],
        [2025, 4, "a", "-1e999"],
        [2025, 13, "a", 1],
        ["1e999", 1, "a", 1],
    ]
    append_csv_rows(tmp_path / "a.csv", [["YEAR", "MONTH", "TYPE", "VOL"], *rows])
    stage_calls = spy_on(monkeypatch, own_files, "stage")
    sales_df = SalesFile(
        read_raw_csv_table(spark, str(tmp_path / "a.csv")), "a"
    ).lines()
    assert to_sorted_tuples(sales_df, "period", "volume") == [
        (date(2025, 3, 1), 100),
        (date(2025, 4, 1), None),
    ]
    assert get_query_plan(*stage_calls[0]).count("regexp_extract(") == 3


def test_type_inference_handles_numeric_boolean_and_null_edge_cases(spark):
    columns = [
        ("bigint", "9" * 18, str(2**63 - 1)),
        ("double", "1", str(2**63)),
        ("double", "-1.5", " 2 "),
        ("string", "1.5", "9" * 400 + ".0"),
        ("boolean", "false\t\t", "TRUE \N{NO-BREAK SPACE}"),
        ("bigint", "None    ", "+1"),
        ("string", "true", "1"),
        ("string", "falsely", "true"),
        ("string", None, "nan"),
    ]
    expected_types, *rows = zip(*columns)
    raw_df = create_literal_df(
        spark, rows, ", ".join(f"cell{i} string" for i in range(len(columns)))
    )
    assert tuple(infer_types(raw_df).values()) == expected_types


def test_profiles_zero_fill_leading_interior_and_trailing_periods(spark):
    rows = [
        ("a", 4, -1.0),
        ("a", 2, 0.5),
        ("a", 2, 2.0),
        ("b", 5, 7.0),
        ("b", 1, 3.0),
        ("c", 3, None),
    ]
    profiles_df, _ = own_files._build_profiles(
        create_literal_df(spark, rows, "type_value string, period int, volume double")
    )
    assert to_sorted_tuples(profiles_df) == [
        ("a", 1.5, [0, 2.5, 0, -1, 0]),
        ("b", 10, [3, 0, 0, 0, 7]),
        ("c", 0, [0] * 5),
    ]
