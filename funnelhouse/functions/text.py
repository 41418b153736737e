"""Missing-value detection, text cleaning and join key normalization for export fields."""

from funnelhouse.functions.expressions import bind_once, literal, literals

# Values that spreadsheets and CSV tools write for missing data. Matched exactly against the whole, untrimmed field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Strings the gold layer treats as null. The first set is matched as is, the second after trimming and uppercasing.
NULL_TOKENS = ("None", "nan", "NaN", "null", "NULL")
UPPER_NULL_TOKENS = ("NAN", "NONE")
# Placeholder for missing text in the silver leads table.
MISSING_TEXT = "nan"
# Name prefix for unknown dimension members.
UNKNOWN_PREFIX = "DESCONHECIDO_"

# Unicode whitespace and the separators U+001C to U+001F, as a string and as a regex character class.
WHITE_SPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)
_WHITE_SPACE_CLASS = r"[\s\x1c-\x1f\x85\p{Z}]"

_MAX_NULL_MARKER_LENGTH = max(map(len, NULL_MARKERS))
_MAX_NULL_TOKEN_LENGTH = max(map(len, NULL_TOKENS + UPPER_NULL_TOKENS))
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"


def full_match_pattern(pattern: str) -> str:
    """Return a regex literal that matches ``pattern`` against a whole field, ignoring surrounding whitespace."""
    return literal(rf"^{_WHITE_SPACE_CLASS}*+(?:{pattern}){_WHITE_SPACE_CLASS}*+\z")


def _has_visible_ascii_ends(text: str) -> str:
    """Check whether the first and last characters are visible ASCII. This lets nearly all fields skip trimming."""
    last_byte = f"substr(binary({text}), -1)"
    return f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"


def _is_normalized(text: str) -> str:
    """Fast-path check for text that :func:`to_single_line` would leave unchanged."""
    needs_cleanup = (
        rf"contains({text}, '  ') OR contains({text}, '\n') OR contains({text}, '\r')"
    )
    return f"{_has_visible_ascii_ends(text)} AND NOT ({needs_cleanup})"


def _trim(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _join_lines(text: str) -> str:
    return rf"replace(replace(replace({text}, '\n', ' '), '\r', ' '), '  ', ' ')"


def _upper_or_null(text: str) -> str:
    return f"if(upper({text}) IN ({literals(UPPER_NULL_TOKENS)}), NULL, upper({text}))"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return f"if({_has_visible_ascii_ends(text)} OR {text} IS NULL, {text}, {bind_once(text, _trim)})"


def is_present(text: str) -> str:
    """Check that a field is neither null nor a null marker."""
    return f"(octet_length({text}) > {_MAX_NULL_MARKER_LENGTH} OR {text} NOT IN ({literals(NULL_MARKERS)}))"


def without_markers(text: str) -> str:
    """Replace null markers with null, leaving other values unchanged."""
    return f"if({is_present(text)}, {text}, NULL)"


def to_single_line(text: str) -> str:
    """Replace line breaks with spaces, replace double spaces with single ones (one pass only), and trim."""
    return f"if({_is_normalized(text)}, {text}, {bind_once(_join_lines(text), _trim)})"


def cleaned(text: str) -> str:
    """Convert a raw field to a single line, preserving case. Null markers become null."""
    return f"if({is_present(text)}, {to_single_line(text)}, NULL)"


def is_null_token(text: str) -> str:
    """Check whether a value is a null that an upstream step serialized as a string."""
    return f"({text} IN ({literals(NULL_TOKENS)}))"


def normalised(text: str) -> str:
    """Trim and uppercase a value for the gold layer. Null tokens become null."""
    use_fast_path = f"octet_length({text}) > {_MAX_NULL_TOKEN_LENGTH} AND {_has_visible_ascii_ends(text)}"
    fallback = bind_once(_trim(text), _upper_or_null)
    return f"CASE WHEN {use_fast_path} THEN upper({text}) WHEN NOT {is_null_token(text)} THEN {fallback} END"


def standardised(text: str) -> str:
    """Prepare a raw field for gold-layer comparisons. Same as ``normalised(cleaned(text))``, but cleans only once."""
    use_fast_path = (
        f"octet_length({text}) > {_MAX_NULL_TOKEN_LENGTH} AND {_is_normalized(text)}"
    )
    single_line = _trim(_join_lines(text))
    fallback = bind_once(
        single_line,
        lambda value: f"if({is_null_token(value)}, NULL, {_upper_or_null(value)})",
    )
    return (
        f"if({is_present(text)}, if({use_fast_path}, upper({text}), {fallback}), NULL)"
    )


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def unknown_placeholder(silver_name: str) -> str:
    """Return the placeholder literal for missing values in a silver column."""
    return literal(UNKNOWN_PREFIX + silver_name.upper())


def label(text: str, silver_name: str) -> str:
    """Convert a raw field to a standardised, non-null join or grouping key."""
    return f"coalesce({standardised(text)}, {unknown_placeholder(silver_name)})"


def address(text: str) -> str:
    """Return the standardised email address, or null if it has no ``@`` (which covers null markers and tokens)."""
    return f"if(contains({text}, '@'), upper({to_single_line(text)}), NULL)"


def digits(text: str) -> str:
    """Extract the digits 0-9 from a field, returning null if there are none."""
    return null_if_empty(f"regexp_replace({text}, '[^0-9]+', '')")


def unaccented(upper_text: str) -> str:
    """Strip precomposed and combining accents from uppercase Portuguese text."""
    return rf"regexp_replace(translate({upper_text}, '{_ACCENTED}', '{_UNACCENTED}'), '\\p{{M}}+', '')"


def words(text: str) -> str:
    """Tokenize text into runs of letters and digits, preserving order."""
    return rf"regexp_extract_all({text}, '[\\p{{L}}\\p{{M}}\\p{{N}}]+', 0)"
