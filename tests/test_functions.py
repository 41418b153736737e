import random
import sys
from datetime import date, datetime

import pytest

from funnelhouse.functions import parsing, text
from funnelhouse.functions.expressions import identifier, literal
from tests.sample_tables import NULL_LIKE_VALUES, EDGE_CASE_TEXTS, create_dataframe


def apply_rule(spark, rule, values):
    return [
        row[0]
        for row in create_dataframe(spark, field=list(values))
        .selectExpr(rule("field"))
        .collect()
    ]


def cleaned(value):
    if value is None or value in text.NULL_MARKERS:
        return None
    return value.translate({10: " ", 13: " "}).replace("  ", " ").strip()


def normalised(value):
    if (
        value is None
        or value in text.NULL_TOKENS
        or value.strip().upper() in text.UPPER_NULL_TOKENS
    ):
        return None
    return value.strip().upper()


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (text.trimmed, lambda value: value and value.strip()),
        (text.cleaned, cleaned),
        (text.normalised, normalised),
        (text.standardised, lambda value: normalised(cleaned(value))),
        (
            text.address,
            lambda value: (
                normalised(cleaned(value)) if value and "@" in value else None
            ),
        ),
    ],
    ids=["trimmed", "cleaned", "normalised", "standardised", "address"],
)
def test_text_rules_match_python_reference(spark, rule, expected):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    tokens = [
        *whitespace,
        *[" ", "\r", "\n"] * 5,
        *"aZ~!@éàßŉ🙂\x7f\x00\u200b\u180e\ufeff",
        "nan",
        "NoNe",
        "null",
        "NA",
    ]
    rng = random.Random(0)
    values = [*NULL_LIKE_VALUES, *EDGE_CASE_TEXTS, *text.NULL_MARKERS]
    values += ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(5000)]
    assert apply_rule(spark, rule, values) == [expected(value) for value in values]


def test_cleaned_replaces_double_spaces_in_single_pass(spark):
    assert apply_rule(spark, text.cleaned, ["a   b", "a    b", "a\r\nb"]) == [
        "a  b",
        "a  b",
        "a b",
    ]


def test_labels_are_never_null(spark):
    labels = apply_rule(
        spark,
        lambda column: text.label(column, "de_origem"),
        [None, " none", " ", "Null", "Feira "],
    )
    assert labels == [
        "DESCONHECIDO_DE_ORIGEM",
        "DESCONHECIDO_DE_ORIGEM",
        "",
        "NULL",
        "FEIRA",
    ]


@pytest.mark.parametrize(
    ("rule", "readable", "unreadable"),
    [
        (
            parsing.integer,
            {
                "+55": 55,
                " 007\xa0": 7,
                "-9223372036854775808": -(2**63),
                "0" * 30 + "1": 1,
            },
            ["9223372036854775808", "5.0", "5 5", "５５", "+", ""],
        ),
        (
            parsing.amount,
            {"+90.50": 90.5, "-3\n": -3.0},
            ["R$ 90,50", "90,50", "1e3", ".5", "5.", "NaN", "Infinity", "1d"],
        ),
        (parsing.boolean, {" TRUE": True, "False": False}, ["yes", "1", "t"]),
        (
            parsing.day_first_time,
            {
                "1/2/2024": datetime(2024, 2, 1),
                "13/02/2024 10:20": datetime(2024, 2, 13, 10, 20),
                " 10/03/2024 2:05:07\n": datetime(2024, 3, 10, 2, 5, 7),
                "31/12/2099 23:59:59": datetime(2099, 12, 31, 23, 59, 59),
            },
            [
                "02/13/2024",
                "2024-01-05",
                "29/02/2023",
                "1/2/24",
                "1/2/2100",
                "1/2/2024 24:00",
                "1/2/2024  1:00",
            ],
        ),
        (
            parsing.day_first_date,
            {"01/01/1900 23:59": date(1900, 1, 1)},
            ["1/2/2024 1:00:60", "1/2/2024 1:5", "0/1/2024", "nan"],
        ),
        (
            parsing.iso_date,
            {"2024-02-13": date(2024, 2, 13)},
            ["nan", "lixo", "2024-13-01"],
        ),
        (text.digits, {"+55 (11) 0-9": "551109"}, ["sem", "１２"]),
        (
            text.unaccented,
            {"JOÃO CONCEIÇÃO": "JOAO CONCEICAO", "JOA\u0303O": "JOAO"},
            [],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    strained_spark, rule, readable, unreadable
):
    cases = readable | dict.fromkeys([*unreadable, None])
    assert (
        dict(zip(cases, apply_rule(strained_spark, rule, cases), strict=True)) == cases
    )


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "line\nbreak\u2028", "a`b.c", "🙂", "${env:HOME}"],
)
def test_literals_and_identifiers_round_trip_through_sql_parser(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
    if "${" not in value:
        assert spark.range(1).selectExpr(f"id AS {identifier(value)}").columns == [
            value
        ]
