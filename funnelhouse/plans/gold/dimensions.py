"""The four dimensions, with dense surrogate keys assigned in order of first appearance."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.functions.text import MISSING_TEXT, normalised, unknown_placeholder
from funnelhouse.operators.ranking import assign_surrogate_keys

# Sort keys for silver rows, within one export and across sources respectively.
EXPORT_ORDER = ("row_no",)
RECORD_ORDER = ("source_id", "record_no")


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition that maps silver column names to dimension column names."""

    name: str
    key: str
    join_columns: dict[str, str]
    detail_columns: dict[str, str] = field(default_factory=dict)
    on_incomplete: Literal["fill", "collapse", "ignore"] = "ignore"
    """Null handling in the classic schema: ``fill`` sorts members with any null last and fills nulls with placeholders;
    ``collapse`` merges rows with all join columns missing into a single unknown member, sorted last."""
    grows_with_leads: bool = False
    """Whether the dimension may be too large to broadcast, in which case joins must handle key skew."""

    @property
    def table(self) -> str:
        """The name of the stored table."""
        return f"dim_{self.name}"

    @property
    def columns(self) -> dict[str, str]:
        """The silver-to-dimension name mapping for all join and detail columns."""
        return self.join_columns | self.detail_columns


CUSTOMER = Dimension(
    name="customer",
    key="pk_cliente",
    join_columns={"nome": "nome", "email": "email"},
    detail_columns={"ddi": "ddi", "fone": "fone", "fone_completo": "fone_completo"},
    on_incomplete="fill",
    grows_with_leads=True,
)
SELLER = Dimension(
    name="seller",
    key="pk_vendedor",
    join_columns={"usuario_email": "vendedor_email", "usuario_nome": "vendedor_nome"},
    detail_columns={"usuario_fone": "vendedor_fone", "usuario_link": "vendedor_link"},
    on_incomplete="collapse",
    grows_with_leads=True,
)
ORIGIN = Dimension(
    name="origin", key="pk_pipeline", join_columns={"de_origem": "de_pipeline"}
)
STAGE = Dimension(
    name="stage", key="pk_estagio", join_columns={"estagio": "de_estagio"}
)
DIMENSIONS = (CUSTOMER, SELLER, ORIGIN, STAGE)


def silver_join_key(column: str) -> str:
    """Build a normalised, non-null join key expression for a silver column."""
    return f"coalesce({normalised(f'CAST({column} AS STRING)')}, {unknown_placeholder(column)})"


def deduplicate_dimension_values(
    silver: DataFrame, dimensions: Sequence[Dimension], order_column: str
) -> DataFrame:
    """Return one row per ``dimension`` and distinct combination of its unnormalised values, in one scan of silver.

    Each row has its group's minimum ``order_column`` and row count (``n_leads``). Other dimensions' columns are null.
    """
    grouping_sets = {
        dimension.name: list(dimension.columns) for dimension in dimensions
    }
    when_clauses = " ".join(
        f"WHEN grouping({columns[0]}) = 0 THEN {literal(name)}"
        for name, columns in grouping_sets.items()
    )
    grouped = silver.groupingSets(
        list(grouping_sets.values()), *chain(*grouping_sets.values())
    )
    return grouped.agg(
        *named_columns(
            dimension=f"CASE {when_clauses} END",
            n_leads="count(*)",
            **{order_column: f"min({order_column})"},
        )
    )


def prepare_classic_rows(
    silver: DataFrame, dimension: Dimension, order: Sequence[str] = ()
) -> DataFrame:
    """Select a classic dimension's deduplication columns, along with an ``incomplete`` flag and the ``order`` columns."""
    value_exprs = list(dimension.columns)
    if dimension.on_incomplete == "collapse":
        missing_literal = literal(MISSING_TEXT)
        is_incomplete = " AND ".join(
            f"coalesce({column}, {missing_literal}) = {missing_literal}"
            for column in dimension.join_columns
        )
        value_exprs = [
            f"if({is_incomplete}, {unknown_placeholder(column)}, {column}) AS {column}"
            for column in value_exprs
        ]
    elif dimension.on_incomplete == "fill":
        is_incomplete = " OR ".join(f"{column} IS NULL" for column in value_exprs)
    else:
        is_incomplete = "false"
    return silver.selectExpr(*order, f"({is_incomplete}) AS incomplete", *value_exprs)


def classic_select_exprs(dimension: Dimension) -> list[str]:
    """Return the projection from :func:`prepare_classic_rows` output to the dimension's published columns."""

    def normalize_column(column: str) -> str:
        text_expr = f"CAST({column} AS STRING)"
        return normalised(
            f"coalesce({text_expr}, {unknown_placeholder(column)})"
            if dimension.on_incomplete == "fill"
            else text_expr
        )

    return [
        f"{normalize_column(column)} AS {name}"
        for column, name in dimension.columns.items()
    ]


def classic_dimension(
    silver: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = EXPORT_ORDER,
    n_rows: int | None = None,
) -> DataFrame:
    """Build a dimension by deduplicating values before normalising them. Complete members get the lowest keys."""
    members = assign_surrogate_keys(
        prepare_classic_rows(silver, dimension, order),
        grain=["incomplete", *dimension.columns],
        order=["incomplete", *order],
        key=dimension.key,
        n_rows=n_rows,
    )
    return members.selectExpr(dimension.key, *classic_select_exprs(dimension))


def conformed_dimension(
    silver: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = EXPORT_ORDER,
    n_rows: int | None = None,
) -> DataFrame:
    """Build a dimension with one member per join key and no nulls, taking attributes from each key's first row."""
    normalized_df = silver.selectExpr(
        *order,
        *(
            f"{silver_join_key(column)} AS {column}"
            for column in dimension.join_columns
        ),
        *dimension.detail_columns,
    )
    members = assign_surrogate_keys(
        normalized_df, list(dimension.join_columns), order, dimension.key, n_rows
    )
    return members.selectExpr(
        dimension.key,
        *(f"{column} AS {name}" for column, name in dimension.join_columns.items()),
        *(
            f"{silver_join_key(column)} AS {name}"
            for column, name in dimension.detail_columns.items()
        ),
    )
