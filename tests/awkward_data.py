"""Small input tables covering edge cases. All names and malformed values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

PLACEHOLDERS = [
    None,
    "",
    " ",
    "\t",
    "nan",
    " None",
    "NULL",
    "0",
    "0.0",
    "unknown",
    "Vide",
    "(vide) ",
]
BRANDS = [
    "VELMORA",
    " velmora\t",
    "Orvante",
    "ZUKARIS",
    "Élan  d'Or",
    "ÉLAN  D'OR",
    "Tous",
    "--",
    "ماركة",
    "KAPPA",
    "Rho",
]
CODES = [
    "A1",
    " a1",
    "A1\t",
    "B2",
    "b2 ",
    "C3",
    "D4",
    "E5",
    "F6",
    "G7",
    "H8",
    "UNLISTED",
]
MODELS = [
    "Uno",
    " uno",
    "Duo",
    'Trio, "long"\nsecond line',
    "back\\slash\r\nand return",
    "#first\r",
]
CITIES = ["Aville", "AVILLE ", "Béville", "Céville", "Dville"]
COMPANIES = [
    "STE A",
    "STE A",
    "ste a",
    "STE B & CIE",
    "STE C, PIÈCES",
    "Tous",
    "",
    None,
]
MARKET_LABELS = [
    "Marché VP",
    "vp",
    "Marché VP",
    "marché vu)",
    "VU (ex VP)",
    "VP / VU",
    "Autres",
    "",
    "0",
    None,
]
SEGMENTS = [
    "SUV",
    " suv",
    "BERLINE",
    "VAN",
    "BREAK",
    "COUPE",
    "PICK-UP",
    "MOTO",
    "nan",
    "",
    None,
]
SUB_SEGMENTS = ["SUV-B", "suv-b ", "SUV-C", "BERLINE-D", "0", None]
HEADERS = [
    [
        "DATV",
        "IM_RI",
        "CD_TYP_CONS",
        "MARQUE",
        "TYP_COM",
        "CD_GENRE",
        "Marché",
        "USAGE",
        "PUISSANCE",
        "DMC",
        "Société",
    ],
    [
        " marque\t",
        "Date V",
        "Marque",
        None,
        "im ri",
        "MARQUE.1",
        "Unnamed: 6",
        "DAT_V2",
        "Marché",
        "",
        "",
        "Positions",
    ],
    [
        "Ventes 2022",
        "CHASSIS",
        "Cd Typ Cons",
        "puissance",
        "(Tous)",
        "dat_v",
        "IM_RI",
        "marché",
        "MARQUE",
        "MARQUE",
    ],
    ["MARQUE", "VILLE", "IM_RI"],
]


class _DataGenerator:
    def __init__(self, seed: int, first: date, last: date):
        self.random = random.Random(seed)
        self.first, self.last = first, last

    def pick(self, *choices):
        return self.random.choice(choices)

    def typed(self, values: list):
        return self.random.choice(
            PLACEHOLDERS if self.random.random() < 0.15 else values
        )

    def day(self, first: date, last: date) -> date:
        return first + timedelta(self.random.randint(0, (last - first).days))

    def vehicle(self, day: date | None) -> dict:
        numeric_cols = ("puissance", "ptac", "pvid", "cyl", "place_assise")
        return {
            "datv": day,
            "im_ri": self.pick(10, 10, 10, 10, 10, 20, 30, None),
            "cd_typ_cons": self.typed(CODES),
            "marque": self.typed(BRANDS),
            "typ_com": self.typed(MODELS),
            "cd_genre": self.pick(
                "12", "12.0", " 12 ", "21.00", "25", "0", "-0", "1e1", "CAMION", None
            ),
            "march": self.pick(*MARKET_LABELS),
            "usage_veh": self.typed(
                ["particulier", "Camion particulier", "REMORQUE", "taxi"]
            ),
            "energie": self.typed(
                ["Essence", "gasoil ", "Hybride", "électrique", "Electrique", "GPL"]
            ),
            "cd_ville": self.pick(
                "101", "101.0", "+7", "7.", ".5", "0", "n/d", "NaN", None
            ),
            "ville": self.typed(CITIES),
            "societe": self.pick(*COMPANIES),
            **{
                name: self.pick(None, 0.0, 4.0, 5.5, 7.0, -1.0, 1e-7, 700.0, 1.5e22)
                for name in numeric_cols
            },
            "date_mec": self.pick(None, day, date(1901, 2, 3)),
            "gps_coords": self.pick(None, None, "", "-40.1,-128.0"),
        }

    def registrations(self, count: int) -> list[dict]:
        ids = sorted(self.random.sample(range(-50, 3 * count), count))
        return [
            {
                "reg_id": 10**12 * base_id,
                **self.vehicle(self.day(self.first, self.last)),
            }
            for base_id in ids
        ]

    def feed(self, count: int) -> list[dict]:
        rows = [
            {
                "delivery_id": delivery_id,
                "received_at": datetime(
                    2026,
                    self.random.randint(1, 9),
                    self.pick(1, 28),
                    self.pick(0, 23),
                    tzinfo=UTC,
                ),
                "reg_id": 10**12 * self.random.randint(0, count // 2),
                **self.vehicle(
                    self.pick(
                        None,
                        *(
                            self.day(date(2025, 11, 1), date(2027, 1, 31))
                            for _ in range(9)
                        ),
                    )
                ),
            }
            for delivery_id in range(count)
        ]
        rows += self.random.choices(rows, k=count // 4)
        return self.random.sample(rows, len(rows))

    def cell(self, header: str | None):
        name = (header or "").strip().upper()
        if name.startswith("DAT") or name == "DMC":
            day = self.day(self.first, self.last)
            return self.pick(
                f"{day}",
                f"{day}",
                f" {day} 08:30:00",
                "2021-02-30",
                "03/04/2021",
                "2021-3-4",
                "",
                None,
            )
        if name.startswith("IM"):
            return self.pick(
                "10",
                "10",
                " 10.0",
                "10.5",
                "9.5",
                "19.5",
                "20",
                "ten",
                "99999999999",
                None,
            )
        choices = {
            "MARQUE": BRANDS,
            "MARCHÉ": MARKET_LABELS,
            "PUISSANCE": ["5", "5,5", " -6.5 ", "7 cv"],
        }
        return self.typed(choices.get(name, CODES))

    def workbooks(self, count: int) -> list[dict]:
        sheets = {}
        for index, header in enumerate(HEADERS):
            body = [[self.cell(name) for name in header] for _ in range(count)]
            ragged_rows = [None, [], body[0][:2], [*body[1], "extra"], *body[:3]]
            sheets[f"year{index // 2}.xlsx", f"sheet{index}"] = [
                header,
                *body,
                *ragged_rows,
            ]
        sheets["again.xlsx", "sheet0"] = sheets["year0.xlsx", "sheet0"][: count // 2]
        sheets["blank.xlsx", "only header"] = [HEADERS[0]]
        sheets["blank.xlsx", "null header"] = [None, ["2020-01-01"], None]
        entries = [
            [self.typed(CODES), self.typed(BRANDS), *SEGMENTS[:3]][: self.pick(1, 3, 5)]
            for _ in range(12)
        ]
        title = [["Title", None], None, []]
        sheets["SEGMENTATION.xlsx", "a"] = [
            *title,
            [" cd_typ_cons", "Segment +", "sous segment", "SEGMENT"],
            *entries,
        ]
        sheets["my segmentation.xlsx", "b"] = [
            ["CD_TYP_CONS", None, "Modele_Pop", "marque"],
            *entries,
            ["CD_TYP_CONS"],
        ]
        sheets["my segmentation.xlsx", "no header"] = [*title, *entries]
        rows = [
            (*sheet_key, cells)
            for sheet_key, sheet_rows in sheets.items()
            for cells in sheet_rows
        ]
        return [
            {
                "row_id": (index - 40) ** 5,
                "file_name": file_name,
                "sheet_name": sheet_name,
                "cells": cells,
            }
            for index, (file_name, sheet_name, cells) in reversed(list(enumerate(rows)))
        ]

    def forecasts(self, count: int) -> list[dict]:
        return [
            {
                "societe": self.pick(
                    "STE A", "STE A", "ste a", "STE B & CIE", "STE NO SALES", ""
                ),
                "scenario": self.pick(
                    "baseline",
                    "baseline",
                    "baseline",
                    "optimiste",
                    "prudent",
                    "Prudent",
                ),
                "model_name": self.pick("seasonal_ar", "trend", "boosted", "home made"),
                "marche": self.pick("VP", "VU"),
                "month_start": date(
                    self.pick(2023, 2024, 2025, 2025, 2026, 2026, 2027),
                    self.random.randint(1, 12),
                    1,
                ),
                "prevision": self.pick(
                    None,
                    0.0,
                    -1.5,
                    0.5,
                    1.0,
                    2.5,
                    1234.5,
                    round(self.random.uniform(0, 4), 2),
                ),
            }
            for _ in range(count)
        ]

    def macro(self, count: int) -> list[dict]:
        indicators = ("pib_index", "inflation", "taux_chmg", "taux_interet")
        sheet_names = (
            "historique",
            " Baseline\t",
            "Optimiste ",
            "Scenario 1/2",
            "conservateur",
            "notes",
        )
        return [
            {
                "sheet_name": self.pick(*sheet_names),
                "date_txt": self.pick(
                    None,
                    " ",
                    "2020-13-01",
                    f" {self.day(date(2018, 1, 1), date(2026, 6, 1))} 00:00",
                ),
                "annee": self.pick(None, "", "2021", " 2025", "2026", "21", "2020.0"),
                "mois": self.pick(None, None, "\t", "1", "007", "12", "13", "0", "mai"),
                **{
                    name: self.pick(
                        None, "n/d", "101,5", " 98.25 ", "-1", "1,000.5", "103"
                    )
                    for name in indicators
                },
            }
            for _ in range(count)
        ]

    def lookups(self) -> dict[str, list[dict]]:
        def pick_segments() -> dict:
            return {
                "segment": self.pick(*SEGMENTS),
                "sous_segment": self.pick(*SUB_SEGMENTS),
            }

        def pick_swapped_segments() -> dict:
            return dict(zip(("sous_segment", "segment"), pick_segments().values()))

        groups = (
            "Alpha (old) and (new)",
            "Alpha",
            "Beta",
            "Divers",
            " diver",
            "DIVERS.",
            "nan",
            None,
        )
        periods = [
            ("ramadan", date(2025, 2, 28), date(2025, 3, 29)),
            ("ramadan", date(2025, 3, 20), date(2025, 4, 1)),
            ("ramadan", date(2025, 12, 30), date(2026, 3, 1)),
            ("ramadan", date(2024, 9, 2), date(2024, 8, 2)),
            ("ramadan", None, date(2023, 1, 1)),
            ("holiday", date(2025, 3, 1), date(2025, 3, 1)),
            ("holiday", date(2026, 5, 1), None),
            ("holiday", date(2026, 12, 31), date(2027, 1, 2)),
        ]
        return {
            "type_codes": [
                {
                    "sheet_name": "s",
                    "cd_typ_cons": self.typed(CODES[:-1]),
                    **pick_segments(),
                }
                for _ in range(30)
            ],
            "brand_models": [
                {
                    "marque": self.typed(BRANDS),
                    "modele": self.typed(MODELS),
                    **pick_swapped_segments(),
                }
                for _ in range(60)
            ],
            "brand_groups": [
                {
                    "marque": self.typed(BRANDS),
                    "groupe": self.pick(*groups),
                    "distributeur": self.pick("D1", "D1", "d1", None),
                }
                for _ in range(14)
            ],
            "brand_origins": [
                {
                    "marque": self.typed(BRANDS),
                    "continent": self.typed(["Europe", " asie", "Amérique", "Océanie"]),
                }
                for _ in range(16)
            ],
            "genre_markets": [
                {"cd_genre_num": code, "march_type": market}
                for code, market in [
                    ("12.00", "marché vp"),
                    ("12", "VU"),
                    (" 21", "autre)"),
                    ("25", None),
                    (None, "VP"),
                ]
            ],
            "calendar_periods": [
                dict(zip(("kind", "date_debut", "date_fin"), period))
                for period in periods
            ],
        }


def awkward_tables(
    seed: int = 1,
    size: int = 600,
    first: date = date(2023, 6, 17),
    last: date = date(2026, 2, 3),
) -> dict[str, list[dict]]:
    """Generate all input tables, with about ``size`` registrations dated from ``first`` to ``last``."""
    generator = _DataGenerator(seed, first, last)
    return {
        "registrations": generator.registrations(size),
        "registration_feed": generator.feed(size // 2),
        "workbook_rows": generator.workbooks(max(4, size // 10)),
        "filed_forecasts": generator.forecasts(max(40, size)),
        "macro_rows": generator.macro(max(20, size // 5)),
        **generator.lookups(),
    }
