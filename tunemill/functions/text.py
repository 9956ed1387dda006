"""Column expressions for normalising free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0 " "           " "    　"
_WORD_START_PATTERN = r"(?<!\p{L})(?=\p{L})"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace.

    Trimming by a character list is slow, so it is skipped when both ends are visible ASCII.
    """
    text = F.col(text) if isinstance(text, str) else text
    first_visible, last_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(first_visible & last_visible, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def has_text(text: Column | str) -> Column:
    return trimmed(text) != ""


def lower_or_default(text: Column | str, default: str) -> Column:
    return F.coalesce(F.lower(trim_to_null(text)), F.lit(default))


def upper_or_default(text: Column | str, default: str) -> Column:
    return F.coalesce(F.upper(trim_to_null(text)), F.lit(default))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters, as in "Hip-Hop" and "3Step"; blank text becomes null.

    Spark's `initcap` starts a word only after a space, which would give "Hip-hop".
    """

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(
        F.transform(F.split(trim_to_null(text), _WORD_START_PATTERN), capitalise), ""
    )
