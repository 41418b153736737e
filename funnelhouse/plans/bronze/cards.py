"""Fallback ingestion for boards without an export: parse leads from the cards on the captured page."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.functions.parsing import integer
from funnelhouse.functions.text import trimmed
from funnelhouse.operators.groups import SplitGroups, row_number, running_sum
from funnelhouse.sources.csv_files import read_csv, write_csv
from funnelhouse.sources.storage import materialize, output_folder
from funnelhouse.sources.tables import read_table

# The eight card patterns, most specific first: substrings of the data-cy attribute, then exact CSS class names.
DATA_CY_PARTS = ("deal", "lead")
CSS_CLASSES = (
    "lead-item",
    "deal-item",
    "business-item",
    "opportunity-item",
    "card",
    "item",
)

# Keywords and search limits for finding likely leads on pages where no pattern matches.
KEYWORDS = ("lead", "negócio", "oportunidade", "cliente", "forms")
KEYWORD_MIN_LENGTH = 11
MAX_KEYWORD_BLOCKS = 200
MAX_KEYWORD_HITS = 20

# Each card line is classified by the first entry with a matching keyword.
KEYWORDS_BY_LINE_TYPE = {
    "Ganho": ("ganho", "won"),
    "Perdido": ("perdido", "lost"),
    "value": ("r$",),
}
CARD_MIN_LENGTH = 6
NAME_LENGTH = 50

# Card extract columns, and defaults for fields missing from a card.
CARD_COLUMNS = (
    "id",
    "nome",
    "email",
    "status",
    "valor",
    "origem",
    "data_captura",
    "url_origem",
)
DEFAULT_STATUS = "Aberto"
DEFAULT_VALUE = "R$0"
EMAIL_DOMAIN = "@email.com"
ORIGIN = "Forms"
CAPTURE_DATE = "2024-01-27"

IS_CARD = f"length(text) >= {CARD_MIN_LENGTH}"
# Matches a number with dots as thousands separators, as in "1.204 leads".
_GROUPED_NUMBER = literal(r"[0-9]++(?:\.[0-9]{3})*+")


def _contains_any(text_expr: str, keywords: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({text_expr}, {literal(keyword)})" for keyword in keywords
        )
        + ")"
    )


def with_pattern(blocks: DataFrame) -> DataFrame:
    """Add ``pattern_no``, the number of the first card pattern that a block matches, or null if none match."""
    conditions = [f"contains(data_cy, {literal(part)})" for part in DATA_CY_PARTS]
    conditions += [f"array_contains(classes, {literal(name)})" for name in CSS_CLASSES]
    cases = " ".join(
        f"WHEN {condition} THEN {pattern_no}L"
        for pattern_no, condition in enumerate(conditions, 1)
    )
    return blocks.selectExpr(
        "*", r"split(css_class, '[ \\t\\n\\f\\r]') AS classes"
    ).selectExpr("capture_id", "block_no", "text", f"CASE {cases} END AS pattern_no")


def read_blocks_by_page(spark: SparkSession, data_dir: str) -> SplitGroups:
    """Read the blocks of all captures, grouped by page."""
    return SplitGroups.fit(
        read_table(spark, data_dir, "page_blocks"), ["capture_id"], ["block_no"]
    )


def select_card_blocks(
    by_page: SplitGroups, captures: DataFrame | None = None, keywords_only: bool = False
) -> DataFrame:
    """Select candidate card blocks, returning ``capture_id``, ``block_no``, trimmed ``text`` and a 1-based ``id``.

    For each page, select all blocks of its highest-priority matching pattern, falling back to its first keyword matches.
    ``captures`` restricts the pages, and ``keywords_only`` excludes those that match a pattern.
    """
    blocks = with_pattern(by_page.fitted_on)
    pages = blocks.groupBy("capture_id").agg(
        *named_columns(page_pattern="min(pattern_no)")
    )
    if captures is not None:
        # Materialize so that Spark knows the page set is small and can filter blocks before shuffling their text.
        pages = materialize(pages.join(captures, "capture_id", "left_semi"))
    if keywords_only:
        pages = pages.filter("page_pattern IS NULL")
    candidates = (
        by_page.join(blocks, pages, "inner")
        .filter("page_pattern IS NULL OR pattern_no = page_pattern")
        .select(
            "capture_id",
            "block_no",
            *named_columns(by_pattern="page_pattern IS NOT NULL", text=trimmed("text")),
        )
        .distinct()
    )
    is_keyword_match = f"length(text) >= {KEYWORD_MIN_LENGTH} AND {_contains_any('lower(text)', KEYWORDS)}"
    candidates = candidates.selectExpr(
        "*", f"by_pattern OR ({is_keyword_match}) AS is_taken"
    )
    within_limits = f"place <= {MAX_KEYWORD_BLOCKS} AND id <= {MAX_KEYWORD_HITS}"
    return (
        by_page.window(
            candidates, place=row_number(), id=running_sum("bigint(is_taken)")
        )
        .filter(f"is_taken AND (by_pattern OR ({within_limits}))")
        .select("capture_id", "block_no", "id", "text")
    )


def parse_cards(card_blocks: DataFrame) -> DataFrame:
    """Replace each block's ``text`` with the parsed lead fields, dropping blocks too short to be a card."""
    cases = " ".join(
        f"WHEN {_contains_any('_line', words)} THEN '{label}'"
        for label, words in KEYWORDS_BY_LINE_TYPE.items()
    )
    line_types_expr = rf"transform(split(lower(text), '\n'), _line -> CASE {cases} END)"
    passthrough_columns = [column for column in card_blocks.columns if column != "text"]
    return (
        card_blocks.filter(IS_CARD)
        .select(
            *passthrough_columns,
            *named_columns(lines=r"split(text, '\n')", kinds=line_types_expr),
        )
        .select(
            *passthrough_columns,
            *named_columns(
                nome=f"left(lines[0], {NAME_LENGTH})",
                last_status="try_element_at(filter(kinds, _kind -> _kind != 'value'), -1)",
                last_value="try_element_at(filter(lines, (_line, _no) -> kinds[_no] = 'value'), -1)",
            ),
        )
        .select(
            *passthrough_columns,
            "nome",
            *named_columns(
                email=f"concat(replace(lower(nome), ' ', ''), {literal(EMAIL_DOMAIN)})",
                status=f"coalesce(last_status, {literal(DEFAULT_STATUS)})",
                valor=f"coalesce({trimmed('last_value')}, {literal(DEFAULT_VALUE)})",
                origem=literal(ORIGIN),
                data_captura=literal(CAPTURE_DATE),
            ),
        )
    )


def bronze_lead_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the cards on every captured page into lead records and write them to bronze as CSV."""
    by_page = read_blocks_by_page(spark, data_dir)
    urls = read_table(spark, data_dir, "page_captures").selectExpr(
        "capture_id", "current_url AS url_origem"
    )
    cards = by_page.join(parse_cards(select_card_blocks(by_page)), urls).select(
        "capture_id", *CARD_COLUMNS
    )
    path = f"{output_folder(spark, out_dir)}/lead_cards"
    write_csv(cards, path)
    return read_csv(spark, path, cards.schema)


def keyword_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 keyword matches within the first 200 blocks of each page that matches no card pattern."""
    return select_card_blocks(
        read_blocks_by_page(spark, data_dir), keywords_only=True
    ).withColumnRenamed("id", "hit_no")


def page_pattern_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's selected card pattern and its matched and skipped block counts, to detect markup changes."""
    return (
        with_pattern(read_table(spark, data_dir, "page_blocks"))
        .drop("text")
        .distinct()
        .groupBy("capture_id", "pattern_no")
        .agg(*named_columns(n="count(*)"))
        .groupBy("capture_id")
        .agg(
            *named_columns(
                n_blocks="sum(n)",
                pattern_no="min(pattern_no)",
                n_matched="coalesce(min_by(n, pattern_no), 0)",
                n_passed_over="coalesce(sum(n) FILTER (WHERE pattern_no IS NOT NULL) - min_by(n, pattern_no), 0)",
            )
        )
    )


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture's URL against its board, and reconcile its card count with the page's stated lead total."""
    captures = read_table(spark, data_dir, "page_captures")
    boards = read_table(spark, data_dir, "export_sources").select("source_id", "url")
    card_counts = (
        select_card_blocks(read_blocks_by_page(spark, data_dir))
        .groupBy("capture_id")
        .agg(*named_columns(n_cards=f"count_if({IS_CARD})"))
    )
    return (
        SplitGroups.fit(captures, ["source_id"], ["capture_id"])
        .join(captures, boards)
        .join(card_counts, "capture_id", "left")
        .selectExpr(
            "*",
            f"replace(regexp_extract(total_text, {_GROUPED_NUMBER}, 0), '.', '') AS first_number",
        )
        .select(
            "capture_id",
            "source_id",
            *named_columns(
                url_ok="contains(current_url, url) IS TRUE",
                stated_total=integer("first_number"),
                n_cards="coalesce(n_cards, 0)",
            ),
        )
        .selectExpr("*", "stated_total - n_cards AS shortfall")
    )
