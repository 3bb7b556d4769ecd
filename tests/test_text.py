"""Tests for unit normalization, markup cleaning, stemming and overlap counts on hand-written and random text."""

import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col, lit, reverse

from shelfrank.functions import stemming
from shelfrank.functions.normalize import (
    UNIT_REPLACEMENTS,
    clean_markup,
    normalize_units,
)
from shelfrank.functions.overlap import count_phrase_occurrences, count_matching_words
from shelfrank.functions.text import (
    get_packed_field,
    pack_fields,
    process_text,
    stem,
    tokens,
)
from shelfrank.plans.cleaning import custom_text_function
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.schemas import JUDGEMENTS
from tests import naive
from tests.compare import assert_rows
from tests.made_up import read_rows


@pytest.fixture
def check(spark):
    def assert_transform_output(transform, expected):
        texts_df = create_small_dataframe(
            spark, ((text,) for text in expected), "text string"
        )
        assert (
            dict(texts_df.select("text", transform(col("text"))).collect()) == expected
        )

    return assert_transform_output


def test_normalizes_units_to_canonical_spelling(check):
    check(
        normalize_units,
        {
            "10 inches": "10in. ",
            "10''": "10in. '",
            "10 inside": "10in. side",
            "10 Inches": "10 Inches",
            "10 foot 6'": "10ft.  6in. ",
            "5 volts": "5 volt. olts",
            "120 v.": "120 volt. ",
            "5 gallons per minute": "5gal.  per minute",
            "200 square feet.": "200sq.ft. ",
            "2 cu .ft": "2cu.ft. ",
            "3 lbs 4 ounces": "3lb.  4oz. ",
            "1 centimeters 2 millimeters 3 milimeters": "1cm.  2 millimeters 3mm. ",
            "90°": "90 deg. ",
            "60 watts 2 amps 5 quarts": "60 watt.  2 amp.  5 qt. s",
            "3 hrs": "3 hrs",
            "3 hrs left": "3 hr left",
            "3 hrs\nleft": "3 hrs\nleft",
            "3 hrs\u0085left": "3 hr left",
            "Y33 .043": "Y33.043",
            "1 . 2 . 3": "1.2 . 3",
            "٣ inches": "٣ inches",
            None: None,
        },
    )


def test_single_pass_unit_normalization_matches_sequential_rules(check):
    def apply_rules_sequentially(text):
        text = re.sub(r"([0-9]) *\. *([0-9])", r"\1.\2", text)
        for pattern, unit in UNIT_REPLACEMENTS:
            text = re.sub(rf"([0-9]) *({pattern})\.?", rf"\g<1>{unit}", text)
        return text

    parts = "inches in ' foot ft lbs pound sq square cu gal gallons oz cm mm ° degree v watt amp qquart hrs hour s"
    parts, rng = [*parts.split(), *"1234567890      ...\n"], random.Random(2)
    texts = ("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(10_000))
    check(normalize_units, {text: apply_rules_sequentially(text) for text in texts})


def test_markup_rules_are_literal_and_ordered(check):
    check(
        clean_markup,
        {
            "&amp;nbsp;": "&nbsp;",
            "<br>": ">",
            "a<br/>b</a<gt/": "ab",
            "6&#39;": "6'",
            "bolt (steel), 3 it's": "bolt (steel), 3 it's",
            "$5-a+b?": " 5 a b ",
            "x's\\b[']+[\"]+": "x",
            None: None,
        },
    )


def test_strict_markup_rules(check):
    check(
        lambda text: clean_markup(text, strict=True),
        {
            '<p>Bob\'s "big" bolt</p>, (steel)': "Bob big bolt steel ",
            "<a\n>": " a\n ",
            "it'sé": "itsé",
            "bolt [note] [] x]": "bolt",
            "size 12.5 size 5 size 12.5x size 123x": " size 5 .5x size 123x",
        },
    )


def test_tokens_split_only_on_unicode_whitespace(check):
    check(
        tokens,
        {
            "a,b bars,": ["a b", "bars "],
            "A\u00a0B\u0085C\x1fD\u3000E\u200bF": ["a", "b", "c", "d", "e f"],
            "😀 İ\u212a": [" ", "i k"],
            " \n": [],
        },
    )


def test_process_text_end_to_end(check):
    check(
        process_text,
        {
            "Hinges, 3 inches-wide Racks": "hinges  3in. wide rack",
            "racks. racks, trays": "racks. racks  trai",
            "é": " ",
            " \t": "",
            "": "",
            None: "null",
        },
    )


def test_stems_known_words(check):
    pairs = (
        "caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled "
        "motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall "
        "hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat "
        "conditional:condit rational:ration vietnamization:vietnam sensibiliti:sensibl triplicate:triplic "
        "hopeful:hope goodness:good revival:reviv replacement:replac cement:cement adoption:adopt opinion:opinion "
        "probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil "
        "is:is ay:ay ays:ai"
    )
    check(stem, dict(pair.split(":") for pair in pairs.split()))


def test_stemming_matches_reference_porter_stemmer_on_random_tokens(check):
    rng = random.Random(1)
    suffixes = [*stemming.STEP_1A, *stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    suffixes += ["ed", "ing", "eed", "y", "e", "ll", "at", "bl", "iz", "t", ""] * 4

    def generate_token():
        prefix = rng.choices("aeiouyyyblstwx1_./-", k=rng.randint(1, 6))
        return "".join(prefix + rng.choices(suffixes, k=rng.randint(0, 3)))

    texts = [[generate_token() for _ in range(50)] for _ in range(1_000)]
    check(
        stemming.stem_tokens,
        {" ".join(text): " ".join(map(naive.porter_stem, text)) for text in texts},
    )


def test_long_token_is_processed_without_truncation(check):
    check(process_text, {"ab" * 100_000 + "ings": "ab" * 100_000})


def test_overlap_counts_substrings(spark):
    cases = [
        ("aa", "aaaa", 2, 1),
        ("in in x", "insid", 0, 2),
        (" a  b ", "a  b a b", 1, 2),
        ("  ", "a  b", 0, 0),
    ]
    df = create_small_dataframe(
        spark, (case[:2] for case in cases), "search string, text string"
    )
    counts_df = df.select(
        "*",
        count_phrase_occurrences(df.search, df.text),
        count_matching_words(df.search, df.text),
    )
    assert [tuple(row) for row in counts_df.collect()] == cases


def test_packed_fields_round_trip(spark):
    packed = pack_fields(lit(""), lit("a b "), lit(""))
    assert tuple(
        spark.range(1)
        .select(*(get_packed_field(packed, index) for index in range(3)))
        .first()
    ) == ("", "a b ", "")


def test_accents_are_removed_by_default(spark, shop):
    def strip_accents(text):
        return text and "".join(
            c
            for c in unicodedata.normalize("NFKD", text)
            if unicodedata.category(c) != "Mn"
        )

    expected = [
        (key, strip_accents(title), strip_accents(search))
        for key, _, title, search, _ in read_rows(shop, JUDGEMENTS)
    ]
    assert_rows(custom_text_function(spark, shop).toArrow(), expected)


def test_applies_custom_transformation(spark, odd):
    expected = [
        (key, search and search[::-1])
        for key, _, _, search, _ in read_rows(odd, JUDGEMENTS)
    ]
    assert_rows(
        custom_text_function(spark, odd, reverse, ["search_term"]).toArrow(), expected
    )
