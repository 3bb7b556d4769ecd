"""Rule-based normalisation of units of measure and markup in product text.

All rules are case-sensitive and run in the order listed, each as one left-to-right pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    left,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from shelfrank.functions.binding import let

ReplacementRules = Sequence[tuple[str, str]]

# Spelling variants of each unit of measure (matched after a digit) and their canonical form.
UNIT_REPLACEMENTS = (
    ("inches|inch|in|'", "in. "),
    ("foot|feet|ft|''", "ft. "),
    ("pounds|pound|lbs|lb", "lb. "),
    (r"(?:square|sq) ?\.?(?:feet|foot|ft)", "sq.ft. "),
    (r"(?:cubic|cu) ?\.?(?:feet|foot|ft)", "cu.ft. "),
    ("gallons|gallon|gal", "gal. "),
    ("ounces|ounce|oz", "oz. "),
    ("centimeters|cm", "cm. "),
    ("milimeters|mm", "mm. "),
    ("°|degrees|degree", " deg. "),
    ("v", " volt. "),
    ("wattage|watts|watt", " watt. "),
    ("amperes|ampere|amps|amp", " amp. "),
    ("qquart|quart", " qt. "),
    (r"hours|hour|hrs[^\n]", " hr "),
)

# Literal symbols, HTML entities and tag fragments found in catalogue text, and their replacements.
MARKUP_REPLACEMENTS = (
    ("$", " "),
    ("?", " "),
    ("&nbsp;", " "),
    ("&amp;", "&"),
    ("&#39;", "'"),
    ("/>/Agt/>", ""),
    ("</a<gt/", ""),
    ("gt/>", ""),
    ("/>", ""),
    ("<br", ""),
)

# Final replacements in non-strict mode. The first three look like regexes but are matched literally.
CLEANUP_REPLACEMENTS = (
    ("'s\\b", ""),
    ("[']+", ""),
    ('["]+', ""),
    ("-", " "),
    ("+", " "),
)

_WORD_END = r"(?![\p{L}\p{N}])"

# Regex rules for strict mode: tags, punctuation, possessives, quotes, hyphens, bracketed notes and sizes.
STRICT_PATTERNS = (
    (r"<[^\n]+?>", ""),
    (r"[ &<>()_,;:!?+^~@#$]+", " "),
    ("'s" + _WORD_END, ""),
    ("['\"]", ""),
    ("-", " "),
    (r" ?\[[^\n]+?\]", ""),
    (r"size [0-9]+\.?[0-9]+" + _WORD_END, ""),
)


def _apply_replacements(
    text: Column,
    rules: ReplacementRules,
    replace: Callable[[Column, Column, Column], Column],
) -> Column:
    """Apply the rules in order inside a lambda, so Spark uses interpreted evaluation for each of them.

    Outside a lambda, codegen would emit a single method for the whole chain, too large for the JVM to compile.
    """

    def apply_rules(value: Column) -> Column:
        for old, new in rules:
            value = replace(value, lit(old), lit(new))
        return value

    return let(text, apply_rules)


def replace_patterns(text: Column, rules: ReplacementRules) -> Column:
    """Apply (regular expression, replacement) rules in order."""
    return _apply_replacements(text, rules, regexp_replace)


def replace_literals(text: Column, rules: ReplacementRules) -> Column:
    """Apply (literal string, replacement) rules in order."""
    return _apply_replacements(text, rules, F.replace)


def normalize_units(text: Column) -> Column:
    """Remove spaces around decimal points and canonicalise units: '2 . 5 inches' becomes '2.5in. '.

    A unit also matches as the prefix of a longer word, so '5 volts' becomes '5 volt. olts'.
    Search queries and product texts are normalised the same way, so they still match each other.
    """
    *rules, hours_rule = (
        (rf"([0-9]) *(?:{variants})\.?", f"$1{unit}")
        for variants, unit in UNIT_REPLACEMENTS
    )
    any_unit_pattern = "|".join(variants for variants, _ in UNIT_REPLACEMENTS)

    def normalize_leading_unit(segment: Column) -> Column:
        expr = when(~left(segment, lit(1)).between("0", "9"), segment)
        for pattern, replacement in rules:
            expr = expr.when(
                segment.rlike(rf"\A{pattern}"),
                regexp_replace(segment, rf"\A{pattern}", replacement),
            )
        return expr.otherwise(segment)

    # Only the hours rule can consume a trailing digit. The other rules never affect each other's matches,
    # so a single split before every measurement is equivalent to one scan per rule.
    segments = split(
        regexp_replace(text, r"([0-9]) *\. *([0-9])", "$1.$2"),
        f"(?=[0-9] *+(?:{any_unit_pattern}))",
    )
    return regexp_replace(
        array_join(transform(segments, normalize_leading_unit), ""), *hours_rule
    )


def clean_markup(text: Column, strict: bool = False) -> Column:
    """Clean up HTML entities, tag fragments and a few symbols.

    With `strict`, also remove complete tags, punctuation, possessives, bracketed notes and sizes.
    """
    text = replace_literals(text, MARKUP_REPLACEMENTS)
    return (
        replace_patterns(text, STRICT_PATTERNS)
        if strict
        else replace_literals(text, CLEANUP_REPLACEMENTS)
    )
