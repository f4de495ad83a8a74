"""Synthetic texts and edge-case rows that every document operator must handle."""

import random
import re
import string

from platemart.sources.literals import create_literal_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row keep words position count node fingerprint score training unit grade severity toxic assessment ids
    n_words kept_text host path rule verdict cell copies part formatted stream runs _key0""".split()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(seed: int, n_words: int) -> str:
    """Generate random synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra sé ti vo zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, and an id shared by two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, generate_text(904, 30_000)),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(907, 40)),
        (None, generate_text(908, 40)),
        (None, None),
        (909, "É\x00İ ẞ x y 🙂 ▁"),
    ]


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'other' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        "map(1, 2) AS pairs",
    )


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Create a multi-partition documents DataFrame with extra columns whose names conflict with internal ones."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(
            partitions
        )
    )


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def reference_connected_components(ids: list, is_linked) -> list:
    """Return the smallest id in each row's connected component, using brute-force pairwise comparison."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    members = {
        label: [id_ for id_, row_label in zip(ids, labels) if row_label == label]
        for label in set(labels)
    }
    return [
        min((id_ for id_ in members[label] if id_ is not None), default=None)
        for label in labels
    ]
