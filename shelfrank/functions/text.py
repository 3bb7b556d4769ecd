"""Text preprocessing and tokenisation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    md5,
    replace,
    size,
    split,
    transform,
    trim,
    unhex,
)

from shelfrank.functions.normalize import (
    clean_markup,
    normalize_units,
    replace_patterns,
)
from shelfrank.functions.stemming import stem_list, stem_tokens
from shelfrank.kernels.arrays import to_contiguous_array

MISSING_TEXT = "null"

_WHITESPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
# Unsupported characters are masked with an underscore until the last step, so spaces only ever delimit tokens.
_PLACEHOLDER = "_"
_PLACEHOLDER_RULE = ("[^a-z0-9./ -]", _PLACEHOLDER)
_TOKEN_RULES = ((f"{_WHITESPACE}(?:{_WHITESPACE}+|(?<! ))", " "), _PLACEHOLDER_RULE)


def _normalize_token_text(text: Column) -> Column:
    return trim(replace_patterns(lower(text), _TOKEN_RULES))


def _placeholders_to_spaces(text: Column) -> Column:
    return replace(text, lit(_PLACEHOLDER), lit(" "))


def tokens(text: Column) -> Column:
    """Lowercase and split on Unicode whitespace, replacing characters other than a-z, 0-9 and ./- with spaces."""
    return transform(words(_normalize_token_text(text)), _placeholders_to_spaces)


def stem(token: Column) -> Column:
    """Return the Porter stem of an element of `tokens`, treating it as one token even if it contains spaces."""
    return _placeholders_to_spaces(
        stem_tokens(replace(token, lit(" "), lit(_PLACEHOLDER)))
    )


def process_text(text: Column, strict: bool = False) -> Column:
    """Normalise units, clean markup, tokenise, stem and rejoin. A null becomes the word 'null'."""
    cleaned = clean_markup(normalize_units(text), strict)
    return or_missing(
        _placeholders_to_spaces(stem_tokens(_normalize_token_text(cleaned)))
    )


def process_in_batches(text: Column) -> Column:
    """Vectorised `process_text` for whole tables. An Arrow UDF masks and stems each distinct token once per batch."""

    @arrow_udf("string")
    def stem_batch(texts: pa.Array) -> pa.Array:
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(to_contiguous_array(texts))
        )
        encoded = token_lists.values.dictionary_encode()
        stems = stem_list(
            pc.replace_substring_regex(
                encoded.dictionary, *_PLACEHOLDER_RULE
            ).to_pylist()
        )
        unmasked = pc.replace_substring(pa.array(stems, pa.string()), _PLACEHOLDER, " ")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                token_lists.offsets, unmasked.take(encoded.indices)
            ),
            " ",
        )

    return stem_batch(or_missing(lower(clean_markup(normalize_units(text)))))


def or_missing(text: Column) -> Column:
    """Replace a null text with `MISSING_TEXT`."""
    return coalesce(text, lit(MISSING_TEXT))


def words(processed_text: Column) -> Column:
    """Split a processed text on spaces, dropping empty strings."""
    return array_remove(split(processed_text, " "), "")


def word_count(processed_text: Column) -> Column:
    """Count the words in a processed text."""
    return size(words(processed_text)).cast("long")


def text_key(text: Column) -> Column:
    """Hash a text to a 128-bit key, so joins and aggregations do not have to shuffle the full text."""
    return unhex(md5(text))


def pack_fields(*fields: Column | str) -> Column:
    """Concatenate processed texts with tabs, which they never contain. Read them back with `get_packed_field`."""
    return concat_ws("\t", *fields)


def get_packed_field(packed: Column, index: int) -> Column:
    """Return the field at a zero-based index of a `pack_fields` value."""
    return get(split(packed, "\t"), index)


def strip_accents(text: Column) -> Column:
    """Decompose characters (NFKD) and drop the non-spacing marks: 'Crème' becomes 'Creme'."""

    @arrow_udf("string")
    def strip_accents_batch(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"\p{Mn}", ""
        )

    return strip_accents_batch(text)
