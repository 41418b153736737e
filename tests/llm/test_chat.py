"""Test chat formatting against a pure-Python tree traversal. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest

from funnelhouse.llm import chat_template as template
from funnelhouse.llm.chat import format_reply_trees
from funnelhouse.llm.queries import formatted_chat_digests
from tests.llm.corpora import sort_rows, collect_sorted

MESSAGES_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_message_trees(seed: int) -> list[tuple]:
    rng, messages = random.Random(seed), []
    for conv_id, max_parent_offset in enumerate([1, 2, 3, 5, 40]):
        for n in range(rng.randint(20, 40)):
            parent = rng.randrange(max(n - max_parent_offset, 0), n) if n else None
            messages.append(
                (
                    conv_id,
                    n,
                    parent,
                    rng.choice(["user", "assistant"]),
                    f"é{n}",
                    float(rng.randrange(3)),
                )
            )
    return messages


def reference_flatten(messages: list[tuple], max_branches: int | None) -> list[tuple]:
    results = []
    for conv_id in {message[0] for message in messages}:
        tree, paths = {
            message[1]: message for message in messages if message[0] == conv_id
        }, []
        for leaf in set(tree) - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] is not None:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (negated_score, _, leaf, path) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            formatted, spans = "<s>", []
            for *_, role, text, _ in path:
                formatted += f"<|{role}|>\n"
                spans += [(len(formatted), len(text))] if role == "assistant" else []
                formatted += f"{text}</s>\n"
            results.append(
                (conv_id, rank, leaf, 0 - negated_score, len(path), formatted, spans)
            )
    return sort_rows(results)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("session", "branches"), [("spark", 2), ("strained_spark", None)]
)
def test_ranks_and_formats_branches(request, session, branches):
    messages = make_message_trees(11)
    df = request.getfixturevalue(session).createDataFrame(messages, MESSAGES_SCHEMA)
    formatted = format_reply_trees(
        df.selectExpr("*", "0 AS depth", "0 AS branch"), branches
    )
    assert not re.search(
        "Python|Arrow|Pandas", formatted._jdf.queryExecution().executedPlan().toString()
    )
    actual = [
        (*row[:-1], [tuple(span) for span in row.loss_spans])
        for row in formatted.collect()
    ]
    assert sort_rows(actual) == reference_flatten(messages, branches)


def test_handles_malformed_trees(spark):
    messages = [
        (1, 1, 99, "user", "parent is missing", None),
        (1, 2, 1, None, None, 4.0),
        (1, 2, 1, None, None, 4.0),
        (1, None, 1, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "leads into the cycle", 0.0),
        (2, 4, 4, "user", "answers itself", 0.0),
        (None, 1, None, "user", "no", 0.0),
        (None, 2, 1, "user", "conversation", 0.0),
    ]
    formatted = format_reply_trees(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), branches=None
    )
    assert collect_sorted(formatted.select("conv_id", "score", "formatted")) == [
        (1, 2.0, "<s><|user|>\nparent is missing</s>\n<||>\n</s>\n"),
        (None, 0.0, "<s><|user|>\nno</s>\n<|user|>\nconversation</s>\n"),
    ]


def test_escaping_removes_every_control_string_and_is_reversible(spark):
    rng = random.Random(12)
    parts = [*template.CONTROL_STRINGS, *"<>|[]/s\\\\\n$", "INST", "/s>", "s>"]
    texts = [
        ("".join(rng.choices(parts, k=rng.randrange(9))),) for _ in range(20_000)
    ] + [(r"a < b \ [1] </div>",)]
    df = spark.createDataFrame(texts, "text STRING").selectExpr(
        "text", f"{template.escape_control_strings('text')} AS safe"
    )
    results = df.selectExpr("*", template.unescape_control_strings("safe")).collect()
    for text, escaped, unescaped in results:
        assert unescaped == text and not any(
            string in escaped for string in template.CONTROL_STRINGS
        )
    assert results[-1].safe == results[-1].text


def test_transcripts_round_trip(spark):
    transcripts = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>\n<|user|>\n😀<\\/s>"),
            (5, "assistant", "<"),
        ],
        2: [
            (0, None, None),
            (0, "a|>\nb<", "\n"),
            (1, "assistant", "x"),
            (1, "assistant", "x"),
            (None, ">\n", "|"),
        ],
        3: [(n, "assistant", "long " * 3000 * (n % 2)) for n in range(17)],
        4: [(0, "user", "")],
        5: [(0, "assistant", "\N{ZERO WIDTH NO-BREAK SPACE}marked")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in transcripts.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in transcripts.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest(full_text),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    digests = formatted_chat_digests(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr("*", "0 AS message_id")
    )
    assert collect_sorted(digests.drop("formatted_chars")) == expected


def test_empty_input_returns_no_conversations(spark):
    assert formatted_chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
