"""Spark expressions that detect and normalise personal data (PII), and generate and format surrogates for it."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    initcap,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.functions.binding import let
from shelfrank.functions.vectors import array_literal
from shelfrank.llm import names

# Entity kinds for the parts of a personal name. A given name uses its gender as its kind.
GENDERS = tuple(names.TITLES)
SURNAME = "surname"
INITIAL = "initial"
# From this attempt on, a surrogate may be longer than the original, so that formats with few unused values still resolve.
MAX_FORMAT_PRESERVING_ATTEMPTS = 16

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_TIMESTAMP = "(?:19|20)[0-9]{2}[01][0-9][0-3][0-9][0-2][0-9](?:[0-5][0-9]){2}"
# Identifier regexes, in match priority order.
PATTERNS = {
    # Only a match from the very start of the local part is unbounded, which keeps matching linear on long dotted text.
    "email": rf"(?:(?<![._%+-]){_EMAIL_LOCAL_CHAR}++|{_EMAIL_LOCAL_CHAR}{{1,64}}+)@(?:[\p{{L}}\p{{N}}-]++\.){{1,126}}\p{{L}}{{2,}}+",
    "ip": rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    "card": f"(?!{_TIMESTAMP})"
    + "[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})"
        r"|\+[0-9](?:[ .-]?[0-9]){7,14}"
    ),
    "iban": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?",
    "ipv6": (
        f"(?=[A-Fa-f:]{{0,38}}+[0-9]){_HEXTET}"
        f"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?)"
    ),
}
_BEFORE = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}+(])"
_AFTER = r"(?![\p{L}\p{N}])"
_INITIAL = r"\p{Lu}(?=\.)"
_NAME = rf"\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:-\p{{Lu}}\p{{L}}++)*+{_AFTER}(?!{_EMAIL_LOCAL_CHAR}{{0,63}}+@)"
_GENDER_BY_TITLE = {
    title: gender for gender, titles in names.TITLES.items() for title in titles
}
_NAME_SEPARATOR = rf"(?:(?<=\b(?:{'|'.join(_GENDER_BY_TITLE)}))\.)? (?:{_INITIAL}\. ?)*+(?:(?:{'|'.join(names.SURNAME_PARTICLES)}) )*+"
_COUNTRY_CODE = r"^\+(?:[0-9]{1,3}(?=[ .(-])|[0-9])"


@dataclass(frozen=True)
class EntityDetector:
    """Detects identifiers, and personal names with a title or one of `given_names` (keyed by script and gender)."""

    given_names: Mapping[tuple[str, str], Sequence[str]]

    def may_hold_entity(self, span: Column) -> Column:
        """Return a cheap pre-filter that is false for most spans in which `words` would find no entity."""
        trigger_words = [
            *_GENDER_BY_TITLE,
            *(
                name
                for known_names in self.given_names.values()
                for name in known_names
            ),
        ]
        return span.rlike(
            f"(?iu)[0-9@]|(?<![^ .])(?:{'|'.join(map(re.escape, trigger_words))}){_AFTER}"
        )

    def words(self, span: Column) -> Column:
        """Return (mention, kind, is_full_name) for each word of a span from `spans`, or one entry for an identifier.

        A name starts after a title or at a known given name, and extends to the end of the span. Its first word is
        a given name unless it is the only word. Titles and words before the name have a null kind.
        """

        def mention_struct(
            mention: Column, kind: Column, is_full_name: Column
        ) -> Column:
            return struct(
                mention.alias("mention"),
                kind.alias("kind"),
                is_full_name.alias("is_full_name"),
            )

        def title_gender(word: Column) -> Column:
            return coalesce(
                *(
                    when(word.isin(titles), gender)
                    for gender, titles in names.TITLES.items()
                )
            )

        def classify_words(words: Column) -> Column:
            def classify_from(start: Column) -> Column:
                def classify_word(word: Column, index: Column) -> Column:
                    prev_title_gender = title_gender(get(words, index - 1))
                    is_last = index == size(words) - 1
                    kind = coalesce(
                        self._listed_gender(word),
                        when(~is_last, prev_title_gender),
                        classify_following_word(word),
                    )
                    is_name = (
                        (start > 0) & (index + 1 >= start) & isnull(title_gender(word))
                    )
                    return mention_struct(
                        word,
                        when(is_name, kind),
                        ~is_last | (isnull(prev_title_gender) & (index >= start)),
                    )

                return transform(words, classify_word)

            is_trigger = transform(
                words,
                lambda word: isnotnull(
                    coalesce(title_gender(word), self._listed_gender(word))
                ),
            )
            return let(array_position(is_trigger, True), classify_from)

        kind_cases = (
            when(span.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in PATTERNS.items()
        )
        identifier = array(mention_struct(span, coalesce(*kind_cases), lit(False)))
        return when(span.rlike("[0-9@]"), identifier).otherwise(
            let(extract_capitalised_words(span), classify_words)
        )

    def candidate(
        self,
        kind: Column,
        identity: Column,
        attempt: Column,
        derive_seed: Callable[..., Column],
    ) -> Column:
        """Generate a candidate surrogate of the same kind and format. `derive_seed` maps values to a secret seed."""
        pad_length = greatest(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))
        padded = concat(identity, repeat(lit("0"), pad_length))

        def generate_surrogate(seed: Column) -> Column:
            surrogate_by_kind = {
                "email": _generate_email(identity, pad_length, seed, derive_seed),
                "ip": _generate_ip_address(identity, pad_length > 0, seed),
                "card": _generate_card_number(padded, seed),
                "iban": _generate_iban(padded, seed),
                "ipv6": _randomise_hex_digits(padded, seed),
                **{
                    gender: self._given_name(identity, gender, attempt, seed)
                    for gender in GENDERS
                },
                SURNAME: _generate_surname(identity, attempt, seed),
            }
            return coalesce(
                *(
                    when(kind == name, surrogate)
                    for name, surrogate in surrogate_by_kind.items()
                ),
                _randomise_characters(padded, seed),
            )

        return let(derive_seed(kind, identity, attempt), generate_surrogate)

    def _listed_gender(self, word: Column) -> Column:
        gender_patterns = (
            (gender, "|".join(map(re.escape, known_names)))
            for (_, gender), known_names in self.given_names.items()
        )
        return coalesce(
            *(
                when(word.rlike(f"(?iu)^(?:{pattern})$"), gender)
                for gender, pattern in gender_patterns
            ),
            lit(None),
        )

    def _given_name(
        self, name: Column, gender: str, attempt: Column, seed: Column
    ) -> Column:
        """Pick a known given name of the same script and gender, falling back to a synthetic one on later attempts."""
        script_cases = []
        for script in names.SYLLABLE_LETTERS:
            surrogate = _generate_name(
                script, names.GIVEN_NAME_ENDINGS[script, gender], attempt, seed
            )
            if known_names := self.given_names.get((script, gender)):
                sampled_name = get(
                    array_literal(known_names, "string"),
                    _seeded_random_int(seed, lit(0), len(known_names)),
                )
                surrogate = when(attempt < 3, sampled_name).otherwise(surrogate)
            script_cases.append(when(_detect_script(name) == script, surrogate))
        return coalesce(*script_cases)


def spans(text: Column) -> Column:
    """Extract the distinct identifiers and runs of capitalised words, including initials and surname particles."""
    return array_distinct(
        regexp_extract_all(
            text,
            lit(_build_entity_pattern(f"{_NAME}(?:{_NAME_SEPARATOR}{_NAME})*+")),
            0,
        )
    )


def extract_capitalised_words(span: Column) -> Column:
    """Return the words and initials of a span from `spans`, or null if the span is an identifier."""
    return when(
        ~span.rlike("[0-9@]"), regexp_extract_all(span, lit(f"{_NAME}|{_INITIAL}"), 0)
    )


def classify_following_word(word: Column) -> Column:
    """Classify a word that follows a given name as an initial or a surname."""
    return when(length(word) == 1, INITIAL).otherwise(SURNAME)


def generate_surrogate_initial(initial: Column, seed: Column) -> Column:
    return upper(_randomise_characters(initial, seed))


def build_token_pattern() -> str:
    """Build a regex that matches every mention `EntityDetector.words` can return."""
    return _build_entity_pattern(f"{_NAME}|{_INITIAL}")


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Strip a mention's formatting to get its identity. Mentions with equal identities are the same entity."""
    return (
        when(kind.isin("email", "ip", "ipv6"), lower(mention))
        .when(kind.isin(*GENDERS, SURNAME, INITIAL), initcap(mention))
        .otherwise(regexp_replace(mention, f"{_COUNTRY_CODE}|[^0-9A-Z]", ""))
    )


def format_like_mention(kind: Column, mention: Column, identity: Column) -> Column:
    """Format an identity with the mention's letter case, or with its country code, spacing and punctuation."""
    country_code = regexp_extract(mention, _COUNTRY_CODE, 0)
    template = regexp_replace(
        substr(mention, length(country_code) + 1), "[0-9A-Z]", "#"
    )
    parts = zip_with(
        split(template, "#"),
        _split_characters(identity),
        lambda sep, char: concat_ws("", sep, char),
    )

    def match_case(char: Column, index: Column) -> Column:
        return when(
            substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    return (
        when(
            kind.isin("email", "ipv6"),
            array_join(transform(_split_characters(identity), match_case), ""),
        )
        .when(
            kind.isin(*GENDERS, SURNAME) & (mention == upper(mention)), upper(identity)
        )
        .when(kind.isin("ip", *GENDERS, SURNAME, INITIAL), identity)
        .otherwise(concat(country_code, array_join(parts, "")))
    )


def _build_entity_pattern(name_pattern: str) -> str:
    email, *numeric, iban, ipv6 = PATTERNS.values()
    return f"{_BEFORE}(?:{email}|(?=[0-9+(])(?:{'|'.join(numeric)})|{iban}|{ipv6}|{name_pattern}){_AFTER}"


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _seeded_random_int(
    seed: Column, index: Column, upper_bound: Column | int
) -> Column:
    return pmod(xxhash64(seed, index), lit(upper_bound)).cast("int")


def _seeded_random_char(alphabet: str, seed: Column, index: Column) -> Column:
    return substr(
        lit(alphabet), _seeded_random_int(seed, index, len(alphabet)) + 1, lit(1)
    )


def _randomise_characters(text: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script (Latin if unsupported)."""

    def randomise_char(char: Column, index: Column) -> Column:
        letter_by_script = {
            script: _seeded_random_char("".join(letters), seed, index)
            for script, letters in names.SYLLABLE_LETTERS.items()
        }
        return coalesce(
            when(char.rlike(r"\p{N}"), _seeded_random_char("0123456789", seed, index)),
            *(
                when(char.rlike(rf"\p{{Is{script}}}"), letter)
                for script, letter in letter_by_script.items()
            ),
            when(char.rlike(r"\p{L}"), letter_by_script[names.LATIN]).otherwise(char),
        )

    return array_join(transform(_split_characters(text), randomise_char), "")


def _generate_email(
    address: Column,
    pad_length: Column,
    seed: Column,
    derive_seed: Callable[..., Column],
) -> Column:
    """Generate an email address with the same top-level domain. Equal domains map to the same surrogate domain."""
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    domain_prefix = let(
        derive_seed(domain),
        lambda domain_seed: _randomise_characters(
            regexp_extract(domain, r".*\.", 0), domain_seed
        ),
    )
    local_part = _randomise_characters(
        concat(local_part, repeat(lit("0"), pad_length)), seed
    )
    return concat(local_part, lit("@"), domain_prefix, substring_index(domain, ".", -1))


def _generate_ip_address(
    address: Column, allow_any_length: Column, seed: Column
) -> Column:
    def randomise_octet(octet: Column, index: Column) -> Column:
        digit_count = when(allow_any_length, 0).otherwise(length(octet))
        min_value, range_size = (
            get(lit(lookup), digit_count)
            for lookup in ([0, 1, 10, 100], [256, 9, 90, 155])
        )
        return (min_value + _seeded_random_int(seed, index, range_size)).cast("string")

    return array_join(transform(split(address, r"\."), randomise_octet), ".")


def _randomise_hex_digits(text: Column, seed: Column) -> Column:
    def randomise_char(char: Column, index: Column) -> Column:
        return when(char == ":", char).otherwise(
            _seeded_random_char("0123456789abcdef", seed, index)
        )

    return array_join(transform(_split_characters(text), randomise_char), "")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with a valid Luhn check digit, preserving the first digit, which identifies the network."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def append_check_digit(payload: Column) -> Column:
        total = aggregate(
            transform(_split_characters(reverse(payload)), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return let(
        concat(
            left(number, lit(1)), _randomise_characters(substr(number, lit(3)), seed)
        ),
        append_check_digit,
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 7064, modulo 97)."""
    country_code = left(number, lit(2))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            _split_characters(concat(account, country_code, lit("00"))),
            lit(0),
            update_remainder,
        )
        return concat(
            country_code, lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(upper(_randomise_characters(substr(number, lit(5)), seed)), build_iban)


def _detect_script(name: Column) -> Column:
    script_cases = (
        when(name.rlike(rf"^\p{{Is{script}}}"), script)
        for script in names.SYLLABLE_LETTERS
    )
    return coalesce(*script_cases, lit(names.LATIN))


def _generate_surname(name: Column, attempt: Column, seed: Column) -> Column:
    name_script = _detect_script(name)
    name_gender = when(
        name.rlike(names.FEMALE_SURNAME_PATTERN), names.FEMALE
    ).otherwise(names.MALE)
    return coalesce(
        *(
            when(
                (name_script == script) & (name_gender == gender),
                _generate_name(script, suffix, attempt, seed),
            )
            for (script, gender), suffix in names.SURNAME_ENDINGS.items()
        )
    )


def _generate_name(script: str, suffix: str, attempt: Column, seed: Column) -> Column:
    """Generate a name from two random syllables and `suffix`. Later attempts use more syllables."""
    consonants, vowels = names.SYLLABLE_LETTERS[script]

    def generate_syllable(index: Column) -> Column:
        return concat(
            _seeded_random_char(consonants, seed, index),
            _seeded_random_char(vowels, seed, -index),
        )

    syllables = transform(
        sequence(lit(1), (attempt / 4).cast("int") + 2), generate_syllable
    )
    return concat(initcap(array_join(syllables, "")), lit(suffix))
