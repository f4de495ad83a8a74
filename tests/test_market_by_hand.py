"""Tests for market reports, time series and association rules, using hand-computed values."""

from datetime import date

from tests.support import sale, sold

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
LAST_JAN = date(2024, 1, 1)


def day(day_of_month: int) -> date:
    """Return the given day of January 2025. January 6 is a Monday."""
    return date(2025, 1, day_of_month)


def make_daily_sales(*counts: int, **fields) -> list[dict]:
    return [
        row
        for day_of_month, count in enumerate(counts, 1)
        for row in sold(count, day(day_of_month), **fields)
    ]


def test_cities_rank_by_sales_then_growth_then_name(run):
    registrations = [row for city in "abc" for row in sold(2, JAN, ville=city)]
    registrations += (
        sold(4, LAST_JAN, ville="c")
        + sold(1, LAST_JAN, ville="d")
        + sold(9, date(2025, 7, 1), ville="d")
    )
    assert run("city_watch", registrations=registrations) == [
        ("A", 2, 0, None, 2),
        ("B", 2, 0, None, 3),
        ("C", 2, 4, -50, 1),
        ("D", 0, 1, -100, 4),
    ]


def test_top_brand_shares_use_total_sales_as_denominator(run):
    registrations = [sale(JAN, marque=brand) for brand in ("b", " B", "c", "a", "vide")]
    assert run("top_brands_and_cities", registrations=registrations) == [
        ("marque", 1, "B", 2, 40, 40),
        ("marque", 2, "A", 1, 20, 60),
        ("marque", 3, "C", 1, 20, 80),
    ]


def test_groups_and_continents_count_new_vehicles_of_any_market(run):
    registrations = sold(3, JAN, marque="a", march=None) + [
        sale(JAN, marque="b"),
        sale(JAN, marque="b", im_ri=20),
    ]
    assert run(
        "top_groups",
        registrations=registrations,
        brand_groups=[{"marque": "A", "groupe": "G (old) (x)"}],
    ) == [(1, "G (old) (x)", "G", 3, 75), (2, "GROUPE_B", "GROUPE_B", 1, 25)]
    origins = [
        {"marque": "a", "continent": " asie"},
        {"marque": "b"},
        {"marque": "b", "continent": "Europe"},
    ]
    assert run(
        "continent_shares", registrations=registrations, brand_origins=origins
    ) == [("ASIE", 3, 100, 75)]


def test_more_than_six_categories_are_bucketed_into_top_five_and_other(run):
    type_codes = [
        {"cd_typ_cons": code, "segment": code, "sous_segment": min(code, "f")}
        for code in "abcdefg"
    ]
    registrations = [sale(JAN, cd_typ_cons=code) for code in "abcdefg"]
    rows = run(
        "segment_mix",
        "dimension slice_no category ventes",
        registrations=registrations,
        type_codes=type_codes,
    )
    assert [row[2:] for row in rows] == [
        *zip("ABCDE", [1] * 5),
        ("Autres", 2),
        ("F", 2),
        *zip("ABCDE", [1] * 5),
    ]


def test_dashboard_kpis_for_unfiltered_and_empty_selections(run):
    registrations = sold(525, LAST_JAN, marque="a") + sold(525, MAR, march="VU")
    kpis = {
        row[:3]: row[3:]
        for row in run("dashboard_market_kpis", registrations=registrations)
    }
    assert len(kpis) == 30 and kpis["Tous", "Tous", "Tous"] == (
        1050,
        "1.1K",
        0,
        1,
        LAST_JAN,
        525,
        50,
        -100,
    )
    assert kpis["Tous", "VP", "ASIE"] == (0, "0", -100, 0, None, None, None, 0)


def test_monthly_breakdowns_by_new_vs_used_energy_and_focus_brand(run):
    registrations = [
        sale(JAN, energie=energy) for energy in ("électrique", "electrique", "0")
    ]
    registrations += [
        sale(JAN, march=None, marque=" velmora"),
        sale(JAN, im_ri=20),
        sale(JAN, im_ri=None),
    ]
    assert run("new_vs_used_monthly", registrations=registrations) == [(JAN, 4, 1, 1)]
    assert run("energy_mix_monthly", registrations=registrations) == [
        (JAN, 0, 0, 0, 1, 1, 1, 3)
    ]
    assert run("focus_brand_monthly", registrations=registrations) == [
        ("VELMORA", JAN, 1, 4, 0.25)
    ]


def test_year_over_year_growth_uses_only_previous_calendar_year(run):
    registrations = (
        sold(2, date(2022, 1, 1))
        + sold(4, LAST_JAN)
        + sold(3, MAR, march="VU")
        + sold(1, FEB)
    )
    assert run("yearly_market_trend", registrations=registrations) == [
        (2022, 2, 0, 0, 2, 100, None, 0),
        (2024, 4, 0, 0, 4, 100, None, 100),
        (2025, 1, 3, 0, 4, 25, -75, 100),
    ]
    assert run("seasonality_profile", registrations=registrations) == [
        ("Tous", 1, 2, 3, True, False),
        ("Tous", 2, 1, 1, False, True),
        ("Tous", 3, 1, 3, False, False),
    ]
    heatmap = run(
        "year_month_heatmap",
        "annee marche mois_1 mois_2 mois_3 total",
        registrations=registrations,
    )
    assert heatmap[-3:] == [
        (2025, "Tous", 0, 1, 3, 4),
        (2025, "VP", 0, 1, 0, 1),
        (2025, "VU", 0, 0, 3, 3),
    ]
    gaps = run("missing_months", "month_start whole_year", registrations=registrations)
    assert [whole_year for _, whole_year in gaps] == [False] * 11 + [True] * 12 + [
        False
    ] * 12


def test_month_exactly_on_iqr_fence_is_not_an_outlier(run):
    counts = enumerate((1, 2, 3, 4, 7), 1)
    registrations = [
        row
        for month, count in counts
        for row in sold(count, date(2025, month, 1), societe="S")
    ]
    columns = "month_start series_kind ventes lower_fence upper_fence is_outlier"
    rows = run(
        "monthly_outliers",
        columns,
        registrations=[*registrations, sale(date(2025, 5, 1))],
    )
    assert [row[1:] for row in rows[-2:]] == [
        ("market", 8, -1, 7, True),
        ("societe", 7, -1, 7, False),
    ]


def test_period_bounds_are_inclusive_and_overlapping_days_count_once(run):
    bounds = [("ramadan", 2, 4), ("ramadan", 3, 5), ("holiday", 6, 1)]
    periods = [
        {"kind": kind, "date_debut": day(start), "date_fin": day(end)}
        for kind, start, end in bounds
    ]
    tables = {
        "registrations": [sale(day(2)), sale(day(5)), sale(MAR, marque="ORVANTE")],
        "calendar_periods": periods,
    }
    assert run("registration_period_flags", **tables) == [
        (1, day(2), 1, 0, 0),
        (2, day(5), 1, 0, 1),
        (3, MAR, 0, 0, 1),
    ]
    assert run("monthly_market_panel", **tables) == [
        (JAN, 2, 0, 2, 1, 0, 0, 0, 4, 1),
        (FEB, 0, 0, 0, 0.5, 0.5, 0, 0, 0, 0),
        (MAR, 1, 0, 1, 1, 0, 1, 1, 0, 0),
    ]


def test_gap_fill_methods_and_no_warning_at_twenty_percent_missing(run):
    registrations = make_daily_sales(0, 1, 0, 4, 0, societe="S") + make_daily_sales(
        1, 1, 0, 1, 1, societe="T"
    )
    assert [
        row[2:] for row in run("daily_gap_fill", registrations=registrations)[:5]
    ] == [
        (None, 0, 0, 0),
        (1, 1, 1, 1),
        (None, 0, 1, 2.5),
        (4, 4, 4, 4),
        (None, 0, 4, 4),
    ]
    assert run(
        "daily_gap_report",
        "societe marche missing_pct warning",
        registrations=registrations,
    ) == [
        ("S", "VP", 60, True),
        ("S", "VU", 100, True),
        ("T", "VP", 20, False),
        ("T", "VU", 100, True),
    ]


def test_outliers_are_replaced_by_moving_average_before_computing_lags(run):
    columns = "jour is_outlier ventes ventes_ma7 ventes_lag1 ventes_jour_suivant"
    rows = run(
        "dealer_daily_features",
        columns,
        registrations=make_daily_sales(1, 1, 1, 9, 1, societe="S"),
    )
    assert [row[1:] for row in rows[2:]] == [
        (False, 1, 1, 1, 3),
        (True, 3, 3, 1, 1),
        (False, 1, 2.6, 3, None),
    ]


def test_weekday_quartiles_are_interpolated(run):
    rows = run("weekday_profile", registrations=sold(1, day(6)) + sold(5, day(13)))
    assert (
        rows[:2] == [("VP", 2025, 0, 2, 3, 2, 3, 4), ("VP", 2025, 1, 1, 0, 0, 0, 0)]
        and len(rows) == 14
    )


def test_sales_levels_use_quartiles_across_both_markets(run):
    rows = run(
        "daily_sales_levels",
        "ventes ventes_niveau",
        registrations=make_daily_sales(3, 4, 4) + make_daily_sales(1, 2, 2, march="VU"),
    )
    assert rows == [(1, "faible"), (2, "moyen"), (3, "eleve"), (4, "tres_eleve")]


def test_scaling_is_fitted_on_training_split_only(run):
    registrations = (
        sold(4, date(2023, 12, 31)) + sold(6, LAST_JAN) + sold(5, date(2024, 1, 2))
    )
    assert run(
        "scaled_daily_features",
        "split_name marche ventes_norm ventes_lag1_norm",
        registrations=registrations,
    ) == [
        ("train", "VP", 1, None),
        ("train", "VU", -1, None),
        ("validation", "VP", 2, None),
        ("validation", "VU", -1, None),
    ]


def test_type_code_series_span_the_months_of_all_sales(run):
    registrations = (
        sold(1, JAN, cd_typ_cons="k") + sold(3, JAN) + sold(5, MAR, cd_typ_cons="K ")
    )
    assert run("type_code_monthly_profiles", registrations=registrations) == [
        ("K", [1, 5], 6, JAN, MAR)
    ]
    assert run("type_code_trends", registrations=registrations) == [("K", 6, 2, -2)]
    columns = "month_start share_last share_mean12 total_mean3"
    assert run("next_month_share_features", columns, registrations=registrations) == [
        (date(2025, 4, 1), 1, 0.416667, 3)
    ]
    type_codes = [{"cd_typ_cons": "k", "segment": "suv"}]
    assert run(
        "segment_monthly_panel", registrations=registrations, type_codes=type_codes
    )[:4] == [
        ("segment", "SUV", JAN, 1, 4, 0.25, 1),
        ("segment", "SUV", FEB, 0, 0, 0, 1),
        ("segment", "SUV", MAR, 5, 5, 1, 1),
        ("segment", "UNKNOWN", JAN, 3, 4, 0.75, 2),
    ]


def test_training_rows_start_in_thirteenth_month_and_have_no_lookahead(run):
    registrations = (
        sold(3, LAST_JAN, cd_typ_cons="k")
        + sold(1, LAST_JAN)
        + sold(7, JAN, cd_typ_cons="k")
    )
    columns = "month_start share share_lag1 share_lag12 share_ma12 total_lag12 total_ma3 month_sin"
    assert run("share_training_frame", columns, registrations=registrations) == [
        (JAN, 1, 0, 0.75, 0.0625, 4, 0, 0.5)
    ]


def test_indicators_are_forward_and_backward_filled_within_sales_date_range(run):
    macro_rows = [
        {"sheet_name": "s", "date_txt": str(month), "inflation": rate}
        for month, rate in ((LAST_JAN, "9"), (FEB, "2"))
    ]
    registrations = [sale(JAN), sale(MAR)]
    assert run(
        "monthly_regressor_panel",
        "month_start total inflation",
        registrations=registrations,
        macro_rows=macro_rows,
    ) == [(JAN, 1, 2), (FEB, 0, 2), (MAR, 1, 2)]


def test_itemset_with_exactly_three_percent_support_is_frequent(run):
    registrations = (
        sold(95, JAN) + sold(2, MAR) + sold(3, FEB, march="VU", marque="VELMORA")
    )
    itemsets = dict(
        run("frequent_itemsets", "itemset n_sales", registrations=registrations)
    )
    assert (
        len(itemsets) == 10
        and itemsets["marche=VU + marque=VELMORA + mois=2"] == 3
        and "mois=3" not in itemsets
    )


def test_rules_with_exactly_five_percent_support_rank_by_lift_then_name(run):
    registrations = sold(95, JAN) + sold(5, FEB, march="VU", marque="VELMORA")
    assert run("rule_network", registrations=registrations)[:2] == [
        (1, "marche=VU", "mois=2", 1, 2, 20),
        (2, "mois=2", "marche=VU", 2, 1, 20),
    ]
    assert run(
        "focus_brand_rules",
        "rule_rank antecedent consequent",
        registrations=registrations,
    ) == [
        (1, "marche=VU", "marque=VELMORA"),
        (2, "marche=VU", "marque=VELMORA + mois=2"),
        (3, "marche=VU + marque=VELMORA", "mois=2"),
    ]
