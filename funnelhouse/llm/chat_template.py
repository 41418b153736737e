"""The chat template as Spark SQL expressions: ``<s>``, then per turn ``<|role|>``, a newline, the text and ``</s>``.

Control strings in a role or text are escaped by inserting a backslash after their first character. Those that already
have backslashes there get one more, which makes the escaping reversible. All other content is unchanged.
"""

import re

from funnelhouse.functions.expressions import bind_once, literal

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus those of other common templates, which tokenizers may also treat as special tokens.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")


def _control_prefix_pattern(escape: str) -> str:
    """Build a regex matching a control string's first character plus ``escape``, allowing further backslashes."""
    prefixes = (
        rf"{re.escape(token[0])}(?={escape}\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
    return literal(f"({'|'.join(prefixes)}){escape}")


def _replace_if_contains(
    text: str, characters: set[str], pattern: str, replacement: str
) -> str:
    """Replace ``pattern`` only if the text contains one of ``characters``, so most rows skip the regex."""

    def build_replace_expr(value: str) -> str:
        may_match = " OR ".join(
            f"contains({value}, {literal(character)})"
            for character in sorted(characters)
        )
        return f"if({may_match}, regexp_replace({value}, {pattern}, {literal(replacement)}), {value})"

    return bind_once(text, build_replace_expr)


def escape_control_strings(text: str) -> str:
    """Escape every control string in the text."""
    return _replace_if_contains(
        text,
        {token[0] for token in CONTROL_STRINGS},
        _control_prefix_pattern(""),
        r"$1\\",
    )


def unescape_control_strings(text: str) -> str:
    """Reverse :func:`escape_control_strings`."""
    return _replace_if_contains(text, {"\\"}, _control_prefix_pattern(r"\\"), "$1")


def turn_header(role: str) -> str:
    """Build the role header that precedes a turn's text."""
    return f"concat({literal(ROLE_OPEN)}, {escape_control_strings(role)}, {literal(ROLE_CLOSE)})"


def parse_turns(formatted: str) -> str:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""
    raw_turns = (
        f"split(substr({formatted}, {len(BEGIN) + 1}), {literal(re.escape(TURN_END))})"
    )
    role_and_text = f"split(substr(_turn, {len(ROLE_OPEN) + 1}), {literal(re.escape(ROLE_CLOSE))}, 2)"
    turn = f"named_struct('role', {unescape_control_strings('_halves[0]')}, 'text', {unescape_control_strings('_halves[1]')})"
    return f"transform(transform(array_remove({raw_turns}, ''), _turn -> {role_and_text}), _halves -> {turn})"


def extract_masked_text(formatted: str, spans: str) -> str:
    """Extract and unescape the text of each loss mask span, then concatenate the results without a separator."""

    def concat_spans(encoded: str) -> str:
        # UTF-32 uses four bytes per code point, so a span can be located without a scan. Decode it with the preceding
        # newline; otherwise a leading byte order mark would be dropped.
        text = f"substr(decode(substr({encoded}, 4 * _span.start - 3, 4 * _span.length + 4), 'UTF-32'), 2)"
        return f"array_join(transform({spans}, _span -> {unescape_control_strings(text)}), '')"

    return bind_once(f"encode({formatted}, 'UTF-32')", concat_spans)
