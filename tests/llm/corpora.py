"""Small corpora for the operator tests. All texts are synthetic."""

import random
import re

import pyarrow as pa

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ön él".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with null ids and texts, blank and very long texts, unusual whitespace and duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_row = (-7, random_text(rng, 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "a\u00a0b\u2003c \x00 😀 É"),
        (-5, random_text(rng, 40_000)),
        (-6, "x" * 20_000),
        duplicate_row,
        duplicate_row,
        (-8, "one id"),
        (-8, "two texts"),
        (None, random_text(rng, 50)),
    ]


def documents(spark, rows: list[tuple], *conflicting_columns: str):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in conflicting_columns
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted(df) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
