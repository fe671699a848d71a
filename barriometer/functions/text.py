"""Clean and normalise manually entered names, categories and numbers."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WHITESPACE = r"(?U)\A\s+|(?<!\s)\s++\z"
_LIST_NUMBER = r"(?U)\A\s*\d+\.\s*"
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and trim Unicode whitespace, including tabs and no-break spaces. Accents are preserved."""
    return F.regexp_replace(F.upper(name), _OUTER_WHITESPACE, "")


def strip_ordinal(name: Column | str) -> Column:
    """Remove one leading list number, such as ``" 12. "``."""
    return F.regexp_replace(name, _LIST_NUMBER, "")


def apply_aliases(name: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace exact matches from a small static mapping in one pass, leaving unmatched values unchanged."""
    if not aliases:
        return F.coalesce(name)
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    return F.coalesce(F.try_element_at(alias_map, name), name)


def contains_text(text: Column | str, substring: str) -> Column:
    """Check for a case-insensitive, accent-sensitive substring match. Null input returns null."""
    return F.contains(F.upper(text), F.upper(F.lit(substring)))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check for a regex match anywhere in the text. Null input returns false, so a negated filter keeps nulls."""
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


@cache
def _decompositions() -> dict[str, str]:
    """Map characters to the letters A-Z and spaces in their NFKD form. All such characters are below U+20000."""
    decomposable = (
        chr(code)
        for code in range(0x80, 0x20000)
        if unicodedata.decomposition(chr(code))
    )
    replacements = {
        char: re.sub("[^A-Z ]", "", unicodedata.normalize("NFKD", char))
        for char in decomposable
    }
    return {char: letters for char, letters in replacements.items() if letters}


def extract_ascii_uppercase(text: Column | str, keep_spaces: bool = False) -> Column:
    """Extract the uppercase letters A-Z after Unicode NFKD normalisation.

    Spark has no normalisation function, so the decompositions are applied as a translation table.
    The few characters that expand to several letters, such as ``Ĳ``, are replaced only in rows containing them.
    """
    single_char = {
        char: letters
        for char, letters in _decompositions().items()
        if len(letters) == 1
    }
    multi_char = {
        char: letters for char, letters in _decompositions().items() if len(letters) > 1
    }
    rules = F.split(
        F.lit("|".join(char + letters for char, letters in multi_char.items())), r"\|"
    )
    expanded = F.aggregate(
        rules,
        text,
        lambda acc, rule: F.replace(
            acc, F.left(rule, F.lit(1)), F.substr(rule, F.lit(2))
        ),
    )
    text = F.coalesce(
        F.when(F.rlike(text, F.lit(f"[{''.join(multi_char)}]")), expanded), text
    )
    translated = F.translate(text, "".join(single_char), "".join(single_char.values()))
    return F.regexp_replace(translated, "[^A-Z ]+" if keep_spaces else "[^A-Z]+", "")


def fold_category(value: Column | str) -> Column:
    """Uppercase a category and strip accents, digits and punctuation: ``" opción 2ª"`` becomes ``OPCION``."""
    return F.trim(extract_ascii_uppercase(F.upper(value), keep_spaces=True))


def fold_category_compact(value: Column | str) -> Column:
    """Normalise a category like :func:`fold_category`, also removing internal spaces."""
    return extract_ascii_uppercase(F.upper(value))


def to_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``1d`` and ``NaN``."""
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("double")


def parse_percent(text: Column | str) -> Column:
    """Parse a number, ignoring percent signs. The result is not divided by 100."""
    return to_number(F.replace(text, F.lit("%")))
