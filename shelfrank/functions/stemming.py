"""The Porter stemmer (1980) as a native Spark expression that stems all tokens of a text at once.

The text is reversed, which turns "a suffix whose stem meets a condition" into "a prefix followed by
a lookahead". Each step of the algorithm is then a regex pass over the whole text, so
stemming needs no Python worker, no explode and no shuffle, and works unchanged on streams.

During the passes, each reversed token is preceded by a space. Three markers are used: `#` protects a token
that is too short to stem, `!` marks a token whose -ed or -ing was just removed, and `Y` is a consonant y.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, reverse, substr

from shelfrank.functions.normalize import replace_literals, replace_patterns

# The suffix tables of the published algorithm: suffix -> replacement.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Conditions on a reversed stem. Porter's "measure" is the number of vowel-consonant sequences in the stem.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy !]"
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_ABOVE_0 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_ABOVE_1 = f"{_MEASURE_ABOVE_0}++{_CONSONANT}++{_VOWEL}"
_SHORT_SYLLABLE = f"[^aeiouywxY !]{_VOWEL}{_CONSONANT}"
_S_OR_T_BEFORE_ION = "(?:(?<!noi)|(?=[st]))"


def _build_suffix_passes(
    suffix_table: Mapping[str, str], condition: str = ""
) -> list[tuple[str, str]]:
    """Build the regex passes for a suffix table, considering only each token's longest matching suffix.

    Rules that append the same letters share a pass. Rules that append nothing run last, because only
    their output can end in another suffix from the table.
    """
    alternatives = defaultdict(list)
    for suffix, replacement in suffix_table.items():
        if suffix == replacement:
            continue
        shared_prefix = commonprefix([suffix, replacement])
        removed, appended = (
            suffix[len(shared_prefix) :],
            replacement[len(shared_prefix) :],
        )
        longer_suffixes = (
            other
            for other in suffix_table
            if other != suffix and other.endswith(suffix)
        )
        negative_lookaheads = "".join(f"(?!{other[::-1]})" for other in longer_suffixes)
        alternatives[appended].append(
            f"{negative_lookaheads}{removed[::-1]}(?={shared_prefix[::-1]}{condition})"
        )
    last_letters = "".join(sorted({suffix[-1] for suffix in suffix_table}))
    return [
        (
            f" (?=[{last_letters}])(?:{'|'.join(alternatives[appended])})",
            f" {appended[::-1]}",
        )
        for appended in sorted(alternatives, reverse=True)
    ]


_CONSONANT_Y = ("(^|[aeiouy ])y", "$1Y")
_PROTECT_SHORT_TOKENS = (" (?=[sY][^ ]?(?![^ ]))", " #")
_STEP_1B = (
    (f" (?:de(?!e)|gni)(?={_HAS_VOWEL})", "!"),
    (f" d(?=ee{_MEASURE_ABOVE_0})", " "),
    (f"!(?=ta|lb|zi|(?!{_MEASURE_ABOVE_1}){_SHORT_SYLLABLE})", " e"),
    (r"!(?:([^aeiouylsz])(?=\1))?", " "),
)
_STEP_1C = (f" [yY](?={_HAS_VOWEL})", " i")
_STEP_5A = (f" e(?={_MEASURE_ABOVE_1}|(?!{_SHORT_SYLLABLE}){_MEASURE_ABOVE_0})", " ")
_STEP_5B = (f" l(?=l)(?={_MEASURE_ABOVE_1})", " ")
_PASSES = (
    _PROTECT_SHORT_TOKENS,
    *_build_suffix_passes(STEP_1A),
    *_STEP_1B,
    _STEP_1C,
    *_build_suffix_passes(STEP_2, _MEASURE_ABOVE_0),
    *_build_suffix_passes(STEP_3, _MEASURE_ABOVE_0),
    *_build_suffix_passes(STEP_4, _S_OR_T_BEFORE_ION + _MEASURE_ABOVE_1),
    _STEP_5A,
    _STEP_5B,
)
_REMOVE_MARKERS = (("#", ""), ("Y", "y"))


def stem_tokens(text: Column) -> Column:
    """Stem every token in a space-separated text.

    Tokens may contain a-z, 0-9 and ./-_ and every non-vowel counts as a consonant. Tokens shorter than
    three characters are left unchanged.
    """
    reversed_tokens = concat(lit(" "), reverse(F.regexp_replace(text, *_CONSONANT_Y)))
    stems = reverse(substr(replace_patterns(reversed_tokens, _PASSES), lit(2)))
    return replace_literals(stems, _REMOVE_MARKERS)


def stem_list(tokens: Sequence[str]) -> list[str]:
    """Stem a list of tokens in plain Python, for use inside tasks. Applies the same passes as `stem_tokens`."""

    def regexp_replace(text: str, pattern: str, replacement: str) -> str:
        return re.sub(pattern, replacement.replace("$", "\\"), text)

    text = " " + regexp_replace(" ".join(tokens), *_CONSONANT_Y)[::-1]
    for rule in (*_PASSES, *_REMOVE_MARKERS):
        text = regexp_replace(text, *rule)
    return text[::-1].split(" ")[: len(tokens)]
