"""Tests for replacing PII with surrogates. All people, addresses, numbers and keys are made up for these tests."""

import hmac
import ipaddress
import re
from collections import Counter
from itertools import product

import pytest
import regex
from pyspark.sql.functions import lit

from shelfrank.llm import jobs, names
from shelfrank.llm.surrogates import keyed_hash, replace_personal_data
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    read_rows,
    create_documents_df,
    with_conflicting_columns,
)

SURROGATE_SECRET = "made-up key"
IDENTIFIER_PATTERN = re.compile(
    r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
)
TEXTS = {
    "people": "Anna Kowalski met Mr. Brandt and Peter O'Neill. Later Kowalski thanked Brandt, and Anna left Paris.",
    "elsewhere": "Ask Dr Kowalski or Anna.",
    "no person": "Brandt is a kind of rusk, sold in version 1.2.3.4.5 since 2019 for 12345 coins.",
    "russian": "Ольга Петрова и Иван Петров",
    "greek": "Ελένη Παπαδάκη και Νίκος Παπαδάκης",
    "mail": "kim.77@mail.example.com KIM.77@MAIL.EXAMPLE.COM lee@mail.example.com юля@пример.рф Anna Lee@example.org",
    "phones": "+1 (415) 555-0134;415.555.0134;(415) 555-0135;+49 30 5550123",
    "numbers": "4111 1111 1111 1111;4111111111111111;078-05-1120;DE89 3704 0044 0532 0130 00;192.0.2.17",
    "titled": "Mrs. Aisha Khan and Mr. Kevin Brown",
    "long names": "John F. Kennedy, Anna van der Berg and Maria Garcia Lopez",
    "learned": "Kevin Johnson; JOHN SMITH; Kowalski",
    "more numbers": "415 555 0134; 2001:db8::1; order 20240101123045",
}


def pseudonymize_texts(
    spark, texts: dict, key: str | None = SURROGATE_SECRET, partitions: int = 3
) -> dict:
    result_df = replace_personal_data(
        create_documents_df(spark, enumerate(texts.values()), partitions), key
    )
    return {list(texts)[row.doc_id]: row.text for row in result_df.collect()}


def shape(text: str) -> str:
    return regex.sub(
        r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", re.sub(r"\d", "9", text))
    )


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    return pseudonymize_texts(spark, TEXTS)


def test_name_surrogates_preserve_gender_and_are_consistent(replaced):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) and (\w+) (\w+)\. Later \2 thanked \3, and \1 left Paris\."
    anna, kowalski, brandt, peter, neill = new_names = re.fullmatch(
        pattern, replaced["people"]
    ).groups()
    assert len(set(new_names)) == 5 and not any(
        name in TEXTS["people"] for name in new_names
    )
    assert (
        anna in names.GIVEN_NAMES[names.LATIN, names.FEMALE]
        and peter in names.GIVEN_NAMES[names.LATIN, names.MALE]
    )
    assert replaced["elsewhere"] == f"Ask Dr {kowalski} or {anna}."
    assert replaced["no person"] == TEXTS["no person"]


def test_replaces_full_names_and_reuses_surrogates_across_documents(replaced):
    aisha, _, kevin, _ = re.fullmatch(
        r"Mrs\. (\w+) (\w+) and Mr\. (\w+) (\w+)", replaced["titled"]
    ).groups()
    for name, group in (
        (aisha, (names.LATIN, names.FEMALE)),
        (kevin, (names.LATIN, names.MALE)),
    ):
        assert name in names.GIVEN_NAMES[group] or name.endswith(
            names.GIVEN_NAME_ENDINGS[group]
        )
    john = re.fullmatch(
        r"(\w+) [A-Z]\. \w+, \w+ van der \w+ and \w+ \w+ \w+", replaced["long names"]
    )[1]
    assert re.fullmatch(
        rf"{kevin} \w+; {john.upper()} [A-Z]+; {replaced['people'].split()[1]}",
        replaced["learned"],
    )
    for case in ("titled", "long names", "learned"):
        before, after = (
            set(re.findall(r"[A-Z]\w+", texts[case])) for texts in (TEXTS, replaced)
        )
        assert before & after <= {"Mr", "Mrs"}


def test_replaces_spaced_phone_numbers_and_ipv6_but_not_timestamps(replaced):
    phone, address, order = replaced["more numbers"].split("; ")
    assert (
        phone == replaced["phones"].split(";")[1].replace(".", " ")
        and order == "order 20240101123045"
    )
    assert ipaddress.IPv6Address(address) != ipaddress.IPv6Address("2001:db8::1")


def test_replaces_unlisted_names_one_to_one_and_ignores_common_words(spark):
    people = [
        tuple(f"{word}ax".title() for word in generate_text(seed, 2).split())
        for seed in range(60)
    ]
    templates = [
        "we met Dr. {} {} there",
        "later {} {} left",
        "so {1} said",
        "and {0} agreed",
    ]
    texts = [
        f"{template.format(*person)}. The end"
        for person in people
        for template in templates
    ] + ["Anna And The Wolf"]
    *output_words, _ = (
        text.split()
        for _, text in sorted(pseudonymize_texts(spark, dict(enumerate(texts))).items())
    )
    pairs = {
        pair
        for text, words in zip(texts, output_words)
        for pair in zip(text.split(), words, strict=True)
    }
    assert {old for old, new in pairs if old != new} == {
        word for person in people for word in person
    }
    assert len(pairs) == len(dict(pairs)) == len({new for _, new in pairs})


@pytest.mark.parametrize(
    ("case", "script"), [("russian", names.CYRILLIC), ("greek", names.GREEK)]
)
def test_name_surrogates_preserve_script(replaced, case, script):
    words = replaced[case].split()
    assert regex.fullmatch(rf"[\p{{{script}}} ]+", replaced[case])
    assert set(words) & set(TEXTS[case].split()) == {words[2]}
    for gender, (given_name, surname) in (
        (names.FEMALE, words[:2]),
        (names.MALE, words[3:]),
    ):
        assert given_name in names.GIVEN_NAMES[script, gender] or given_name.endswith(
            names.GIVEN_NAME_ENDINGS[script, gender]
        )
        assert surname.istitle() and surname.endswith(
            names.SURNAME_ENDINGS[script, gender]
        )


def test_email_surrogates_preserve_format_case_and_shared_domains(replaced):
    before = TEXTS["mail"].split()
    after = replaced["mail"].split()
    assert not set(before) & set(after)
    assert [shape(word) for word in after if "@" in word] == [
        shape(word) for word in before if "@" in word
    ]
    assert (
        after[1] == after[0].upper()
        and after[2].split("@")[1] == after[0].split("@")[1]
    )
    assert after[0].endswith(".com") and regex.fullmatch(r"[\p{Cyrillic}@.]+", after[3])


def test_number_surrogates_preserve_format_and_have_valid_check_digits(replaced):
    for case in ("phones", "numbers"):
        assert shape(replaced[case]) == shape(TEXTS[case])
        assert not set(replaced[case].split(";")) & set(TEXTS[case].split(";"))
    with_country_code, dotted, other, german = (
        re.sub(r"\D", "", phone) for phone in replaced["phones"].split(";")
    )
    assert (
        with_country_code == f"1{dotted}"
        and other != dotted
        and german.startswith("49")
    )

    spaced_card, card, _, iban, address = (
        replaced["numbers"].replace(" ", "").split(";")
    )
    assert spaced_card == card and card[0] == "4"
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert ipaddress.ip_address(address)


def test_surrogates_depend_on_key_but_not_partitioning(spark, replaced, as_if_large):
    assert pseudonymize_texts(spark, TEXTS, partitions=1) == replaced
    other_key_texts = pseudonymize_texts(spark, TEXTS, key=None)
    assert [case for case in TEXTS if other_key_texts[case] == replaced[case]] == [
        "no person"
    ]


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    addresses = [
        ".".join(octets)
        for octets in product("12345", "123456789", "123456789", "12345678")
    ]
    given_names = names.GIVEN_NAMES[names.GREEK, names.MALE]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(1, ", ".join(addresses + given_names))])
    )
    result_df = replace_personal_data(documents_df, SURROGATE_SECRET)
    (row,) = result_df.collect()
    surrogates = set(row.text.split(", "))
    assert len(surrogates) == row.n_entities == len(
        addresses + given_names
    ) and not surrogates & set(addresses + given_names)
    assert_extra_columns_preserved(result_df)


def test_job_replaces_all_identifiers_and_preserves_other_text(spark, corpus):
    def count_masked_rows(rows: list) -> Counter:
        return Counter(
            (row[0], row[1] and IDENTIFIER_PATTERN.sub("_", row[1])) for row in rows
        )

    def extract_identifiers(rows: list) -> set[str]:
        return {
            identifier
            for row in rows
            for identifier in IDENTIFIER_PATTERN.findall(row[1] or "")
        }

    before = read_rows(corpus, "documents", "doc_id", "text")
    after = jobs.pseudonymised_documents(spark, corpus).collect()
    assert count_masked_rows(after) == count_masked_rows(before)
    assert len(extract_identifiers(after)) == len(
        extract_identifiers(before)
    ) and not extract_identifiers(after) & extract_identifiers(before)


@pytest.mark.parametrize("key", ["short", "long" * 50])
def test_keyed_hash_matches_hmac(spark, key):
    actual = spark.range(1).select(keyed_hash(key, lit("é"), lit(3))).first()[0]
    assert actual == hmac.new(key.encode(), "é\n3".encode(), "sha512").hexdigest()
