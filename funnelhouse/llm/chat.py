"""Convert reply trees to formatted conversations with a loss mask, using only DataFrame operations.

A branch is a root-to-leaf path. Each message is traced to its root by pointer jumping, so a tree of depth d takes
about log2(d) self-joins, which carry only ids and scores. Branches are ranked, the selected ones are expanded into
messages using the same ancestor tables, and the message text is joined in last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.llm import chat_template as template
from funnelhouse.operators.groups import SplitGroups, row_number
from funnelhouse.sources.storage import (
    materialize,
    observe_metrics,
    prompt_shuffle_cleanup,
    scratch_scope,
)

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat transcripts (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    All rows are kept, each as a reply to the previous one. Ties on turn are broken by role and text, and null turns
    sort last.
    """
    df = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    groups = SplitGroups.fit(df, ["conv_id"], ["unnumbered", "turn", "role", "text"])
    return groups.window(df, message_id=row_number()).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` branches of each conversation (all if None) as one string each.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Branches are ranked
    by mean score, then length (both descending), then leaf id. Returns ``conv_id``, ``branch`` (1-based rank),
    ``leaf_id``, ``score``, ``n_turns``, ``formatted`` (see :mod:`funnelhouse.llm.chat_template`) and
    ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of each ``loss_role`` message's text.

    A message with a null or missing parent is a root. Null roles and texts default to empty and null scores to 0.
    Messages with a null ``conv_id`` form one conversation. Duplicate ids are resolved by taking the minimum
    (parent, score) and, independently, the minimum (role, text). Messages with a null id, or whose ancestry contains
    a cycle, are dropped.
    """
    messages = messages.filter("message_id IS NOT NULL").selectExpr(
        "named_struct('id', conv_id) AS conv_id",
        "message_id",
        "parent_id",
        "coalesce(double(score), 0D) AS score",
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS content",
    )
    with prompt_shuffle_cleanup(
        messages.sparkSession
    ), scratch_scope() as persist_result:
        ancestor_tables = _build_ancestor_tables(messages)
        branch_nodes = persist_result(
            _expand_branches(
                _select_top_branches(ancestor_tables, branches), ancestor_tables
            )
        )
    contents = messages.groupBy(*_MESSAGE_KEYS).agg(
        *named_columns(content="min(content)")
    )
    # The join key can be skewed because a root appears in every branch of its tree.
    turns = SplitGroups.fit(branch_nodes, _MESSAGE_KEYS, ["branch"]).join(
        branch_nodes, contents, "inner"
    )
    return _format_branches(turns, loss_role).withColumn("conv_id", col("conv_id.id"))


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build the pointer-jumping tables: table k maps each still-unresolved message to its 2**k-th ``ancestor``.

    ``ancestor`` is null beyond the root. ``depth`` and ``total`` are the count and score sum of the messages traversed.
    """
    edges = messages.groupBy(*_MESSAGE_KEYS).agg(
        *named_columns(link="min(struct(parent_id, score))")
    )
    edges = materialize(
        edges.selectExpr(
            "conv_id", "message_id", "link.parent_id AS ancestor", "link.score AS total"
        )
    )
    parents = edges.selectExpr(
        "conv_id", "message_id AS ancestor", "true AS is_present"
    )
    paths = SplitGroups.fit(edges, ["conv_id", "ancestor"], ["message_id"]).join(
        edges, parents
    )
    paths = paths.selectExpr(
        *_MESSAGE_KEYS,
        "if(is_present, ancestor, NULL) AS ancestor",
        "1L AS depth",
        "total",
    )

    ancestor_tables = []
    while True:
        paths, metrics = observe_metrics(
            paths, n_rows="count(*)", n_under_way="count(ancestor)"
        )
        ancestor_tables.append(materialize(paths))
        # Stop when all messages are resolved, or when none reached a root this iteration: the rest lead into cycles.
        if metrics.get["n_under_way"] in (0, metrics.get["n_rows"]):
            return ancestor_tables
        unresolved = ancestor_tables[-1].filter("ancestor IS NOT NULL")
        all_paths = _union_resolved_messages(ancestor_tables[:-1], ancestor_tables[-1])
        next_hops = all_paths.selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, depth, total) AS onward",
        )
        groups = SplitGroups.fit(
            unresolved,
            ["conv_id", "ancestor"],
            ["message_id"],
            metrics.get["n_under_way"],
        )
        paths = groups.join(unresolved, next_hops, "inner").selectExpr(
            "conv_id",
            "message_id",
            "onward.ancestor",
            "depth + onward.depth AS depth",
            "total + onward.total AS total",
        )


def _union_resolved_messages(
    ancestor_tables: list[DataFrame], df: DataFrame
) -> DataFrame:
    """Union ``df`` with the messages in ``ancestor_tables`` that are resolved to a root (null ``ancestor``)."""
    for table in ancestor_tables:
        df = df.unionByName(table.filter("ancestor IS NULL"))
    return df


def _select_top_branches(
    ancestor_tables: list[DataFrame], branches: int | None
) -> DataFrame:
    """Select the top-ranked root-to-leaf paths per conversation, each identified by its leaf."""
    parents = (
        ancestor_tables[0].selectExpr("conv_id", "ancestor AS message_id").distinct()
    )
    leaves = _union_resolved_messages(
        ancestor_tables, ancestor_tables[0].filter("false")
    ).join(parents, _MESSAGE_KEYS, "left_anti")
    leaves = materialize(
        leaves.selectExpr(
            "conv_id",
            "message_id AS leaf_id",
            "-total / depth AS deficit",
            "-depth AS brevity",
        )
    )
    ranked = SplitGroups.fit(
        leaves, ["conv_id"], ["deficit", "brevity", "leaf_id"]
    ).window(leaves, branch=row_number())
    top_branches = (
        ranked if branches is None else ranked.filter(col("branch") <= branches)
    )
    return top_branches.selectExpr(
        "conv_id", "branch", "leaf_id", "0 - deficit AS score", "-brevity AS position"
    )


def _expand_branches(
    top_branches: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each branch into one row per ``message_id``, with its ``position`` (1 at the root).

    Starts at the leaf and applies the ancestor tables from longest jump to shortest, halving the gaps at each level.
    """
    branch_nodes = top_branches.withColumn("message_id", col("leaf_id"))
    for level, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        branch_nodes = materialize(branch_nodes)
        groups = SplitGroups.fit(branch_nodes, _MESSAGE_KEYS, ["branch"])
        ancestors = table.filter("ancestor IS NOT NULL").select(
            "conv_id", "message_id", "ancestor"
        )
        with_ancestors = groups.join(
            branch_nodes.filter(f"position > {2**level}"), ancestors, "inner"
        )
        branch_nodes = branch_nodes.unionByName(
            with_ancestors.selectExpr(
                *_BRANCH_COLUMNS,
                f"position - {2**level} AS position",
                "ancestor AS message_id",
            )
        )
    return branch_nodes


def _format_branches(turns: DataFrame, loss_role: str) -> DataFrame:
    """Concatenate each branch's turns into one value. A branch is the only unit that must fit in a task's memory."""
    window_spec = "PARTITION BY conv_id, branch ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    span_start = f"{len(template.BEGIN)} + coalesce(sum(length(turn)) OVER ({window_spec}), 0) + header_length"
    span_length = f"bigint(length(turn) - header_length - {len(template.TURN_END)})"
    sorted_turns = "sort_array(collect_list(struct(position, turn, span)))"
    return (
        turns.selectExpr(
            *_BRANCH_COLUMNS,
            "position",
            "content.*",
            f"{template.turn_header('content.role')} AS header",
        )
        .selectExpr(
            *_BRANCH_COLUMNS,
            "position",
            f"role = {literal(loss_role)} AS is_learnt",
            "length(header) AS header_length",
            f"concat(header, {template.escape_control_strings('text')}, {literal(template.TURN_END)}) AS turn",
        )
        .selectExpr(
            "*",
            f"if(is_learnt, struct({span_start} AS start, {span_length} AS length), NULL) AS span",
        )
        .groupBy("conv_id", "branch")
        .agg(
            *named_columns(
                leaf_id="min(leaf_id)", score="min(score)", turns=sorted_turns
            )
        )
        .selectExpr(
            *_BRANCH_COLUMNS,
            "bigint(size(turns)) AS n_turns",
            f"concat({literal(template.BEGIN)}, array_join(turns.turn, '')) AS formatted",
            "array_compact(turns.span) AS loss_spans",
        )
    )
