"""Regex matching of attack patterns in untrusted text.

Spark's ``rlike`` backtracks: a long run of spaces after a quote overflows its stack on a pattern
as simple as ``'( |\\+)*or``, and it tries alternatives one by one at every position. Attack
patterns therefore run on Arrow's RE2, which handles a whole pattern list in one linear pass.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsift.functions import kernels
from reqsift.functions.text import WHITE_SPACE, has_percent_escape, percent_decode

_BRACKET_CLASS_OR_ESCAPE = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\.")
_ESCAPE = re.compile(r"\\.")


@dataclass(frozen=True)
class RegexDialect:
    """Overrides for RE2's character classes and case folding.

    ``classes`` maps shorthand character classes to their members. ``stand_ins`` holds replacements
    applied to the text before matching, which control what ``(?i)`` treats as an ASCII letter.
    """

    classes: Mapping[str, str]
    stand_ins: Mapping[str, str]

    def spell_out(self, pattern: str) -> str:
        """Expand the shorthand character classes in a pattern."""

        def expand(match: re.Match) -> str:
            token = match[0]
            if token in self.classes:
                return f"[{self.classes[token]}]"
            return _ESCAPE.sub(
                lambda escape: self.classes.get(escape[0], escape[0]), token
            )

        return _BRACKET_CLASS_OR_ESCAPE.sub(expand, pattern)


# Match whitespace and digits in every script, and fold the Turkish dotted and dotless i to i.
UNICODE = RegexDialect(
    {r"\s": WHITE_SPACE, r"\d": r"\p{Nd}"}, {"\u0130": "I", "\u0131": "I"}
)
# Case folding is ASCII-only, so the long s and the Kelvin sign must not fold to s and k.
ASCII = RegexDialect({}, {"\u017f": "\ufffd", "\u212a": "\ufffd"})


def whole_word(pattern: str) -> str:
    """Wrap a pattern to match only with no adjacent Unicode letter, digit or underscore."""
    return rf"(?:^|[^\pL\pN_])(?:{pattern})(?:$|[^\pL\pN_])"


def validate_patterns(patterns: Mapping[int, str], label: str) -> None:
    """Raise ``ValueError`` with the id of the first pattern that cannot run in linear time."""
    for key, pattern in patterns.items():
        try:
            kernels.search_any(pa.array([""]), [pattern])
        except ValueError as exc:
            raise ValueError(f"{label} {key} cannot be searched: {exc}") from exc


def matches_any(
    text: Column | str, patterns: Iterable[str], dialect: RegexDialect = UNICODE
) -> Column:
    """Return whether any pattern occurs in the text; false for null."""
    expanded = [dialect.spell_out(pattern) for pattern in patterns]
    replacements = dialect.stand_ins

    @F.arrow_udf("boolean")
    def matches_any_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            kernels.search_any(
                kernels.replace_characters(texts, replacements), expanded
            )
        )

    return matches_any_udf(text)


def matching_ids(
    text: Column | str, patterns: Mapping[int, str], dialect: RegexDialect = UNICODE
) -> Column:
    """Return the ids of the patterns that occur in the text, in the given order; empty for null."""
    expanded = {key: dialect.spell_out(pattern) for key, pattern in patterns.items()}
    replacements = dialect.stand_ins

    @F.arrow_udf("array<bigint>")
    def matching_ids_udf(texts: pa.Array) -> pa.Array:
        return kernels.find_matching_pattern_ids(
            kernels.replace_characters(texts, replacements), expanded
        )

    return matching_ids_udf(text)


def decode_fully(
    text: Column, patterns: Iterable[str], dialect: RegexDialect = UNICODE
) -> Column:
    """Decode arbitrarily nested percent-encoding in non-null text.

    Returns a struct of ``rounds`` (passes that changed the text), ``decoded_text`` and
    ``first_hit_round`` (passes needed before a pattern matched; null if none ever did).
    """
    expanded = [dialect.spell_out(pattern) for pattern in patterns]
    replacements = dialect.stand_ins

    @F.arrow_udf("rounds int, decoded_text string, first_hit_round int")
    def decode_fully_udf(texts: pa.Array, decoded_once: pa.Array) -> pa.Array:
        return kernels.percent_decode_until_stable(
            texts, decoded_once, expanded, replacements
        )

    return decode_fully_udf(
        text, F.when(has_percent_escape(text), percent_decode(text))
    )
