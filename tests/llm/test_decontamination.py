"""Test benchmark contamination detection. All questions are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from shelfrank.llm import jobs
from shelfrank.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    mark_contaminated,
)
from shelfrank.sources.store import Scratch
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    read_rows,
    create_documents_df,
    with_conflicting_columns,
)

TRIP_TEMPLATE = (
    "{0} drives {3} {5} to visit {1} and pays {6}{4} for fuel. On the way back {2} takes a detour of {7} {5}. "
    "How many {5} does {8} drive in all, and what should {9} pay if they share the cost?"
)
BENCHMARK_ITEMS = {
    1: TRIP_TEMPLATE.format(
        "Tobin", "Maria", "Tobin", 12, 30, "miles", "$", 5, "Tobin", "Maria"
    ),
    2: "Which planet has the longest year?",
    3: "Die Straße ist groß und der Fluß ist weiß, wie heißt die schöne alte Stadt am großen Meer?",
    4: "小明有3个苹果，他又买了5个苹果，现在他一共有多少个苹果？",
    5: "17 + 25 * 3 - 8 / 2 + 41 - 6 + 9 = 128",
    6: generate_text("long item", 80),
    7: "Who wrote Moby Dick?",
    8: "Who founded Standard Oil Company?",
    9: "Linda drives 20 miles in 4 hours. What is her speed?",
    10: "Tom has 5 apples and buys 5 more. How many has he now?",
}
ALTERNATE_TRIP_VALUES = (
    "Wen Li",
    "Oskar",
    "Wen Li",
    "1,250.5",
    "forty two",
    "kilometers",
    "€",
    7,
    "Wen Li",
    "Oskar",
)
CASES = {
    "quoted": (BENCHMARK_ITEMS[1], [1], False),
    "upper case": (BENCHMARK_ITEMS[1].upper(), [1], False),
    "lower case without punctuation": (
        re.sub("[,?]", "", BENCHMARK_ITEMS[1].lower()),
        [1],
        False,
    ),
    "other numbers, names and units": (
        TRIP_TEMPLATE.format(*ALTERNATE_TRIP_VALUES),
        [1],
        True,
    ),
    "two versions": (
        f"{TRIP_TEMPLATE.format(*ALTERNATE_TRIP_VALUES)}\n{BENCHMARK_ITEMS[1].replace('Tobin', 'Kai')}",
        [1],
        True,
    ),
    "one person becomes five": (
        TRIP_TEMPLATE.format("Ida", "Uwe", "Kai", 1, 2, "miles", "$", 3, "Bo", "Zoe"),
        [],
        False,
    ),
    "a short item": (BENCHMARK_ITEMS[2], [2], False),
    "nearly a short item": ("Which planet has the longest rings?", [], False),
    "upper case changes the spelling": (BENCHMARK_ITEMS[3].upper(), [3], False),
    "ideographs": (BENCHMARK_ITEMS[4].replace("3", "14"), [4], True),
    "numbers only": (BENCHMARK_ITEMS[5], [5], False),
    "other numbers only": ("1 + 2 * 3 - 4 / 5 + 6 - 7 + 8 = 9", [], False),
    "a few edits": (
        replace_random_words(BENCHMARK_ITEMS[6], 0, 2).replace(" ", " extra ", 1),
        [6],
        False,
    ),
    "half an item": (" ".join(BENCHMARK_ITEMS[6].split()[20:60]), [6], False),
    "a phrase of an item": (" ".join(BENCHMARK_ITEMS[6].split()[:12]), [], False),
    "three tokens": (
        f"{BENCHMARK_ITEMS[7]} {BENCHMARK_ITEMS[8].lower()}",
        [7, 8],
        False,
    ),
    "three tokens about others": (
        "Who wrote Oliver Twist? Who founded Acme Company?",
        [],
        False,
    ),
    "mostly slots": ("Sarah drives 12 miles in 3 hours. What is her speed?", [9], True),
    "equal numbers part": (
        "Tom has 7 apples and buys 9 more. How many has he now?",
        [10],
        True,
    ),
    "two items": (f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[6]}", [2, 6], False),
}


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        list(BENCHMARK_ITEMS.items()), "item_id long, text string"
    )


def test_detects_quoted_and_reparameterised_items_without_false_positives(
    spark, benchmark, as_if_large
):
    texts = [
        f"{generate_text(name, 40)}. {text} {generate_text((name, 2), 40)}"
        for name, (text, _, _) in CASES.items()
    ]
    marked_df = mark_contaminated(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts))),
        benchmark,
    )
    actual = {
        list(CASES)[row.doc_id]: (row.item_ids, row.reparameterised, row.contaminated)
        for row in marked_df.collect()
    }
    assert actual == {
        name: (item_ids, reparameterised, bool(item_ids))
        for name, (_, item_ids, reparameterised) in CASES.items()
    }
    assert_extra_columns_preserved(marked_df, "contaminated")


def test_match_reports_coverage_and_changed_slots(spark, benchmark):
    documents_df = create_documents_df(
        spark, [(7, BENCHMARK_ITEMS[1].replace("12", "13").replace("Maria", "Nia"))]
    )
    (match,) = find_benchmark_matches(documents_df, benchmark).collect()
    assert (match.doc_id, match.item_id, match.coverage, match.changed_slots) == (
        7,
        1,
        1.0,
        3,
    )


def test_shared_instruction_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    instruction = generate_text("instruction", 11)
    row_counts = []
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda *args: row_counts.append((df := original_keep(*args)).count()) or df,
    )
    items = [(i, f"{instruction} {generate_text(i, 20)}") for i in range(200)]
    texts = [(i, f"{instruction} {generate_text(-i, 20)}") for i in range(300)]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert [
        (row.doc_id, row.item_id, row.coverage) for row in matches_df.collect()
    ] == [(0, 0, 1.0)]
    assert max(row_counts) < len(items) * len(texts) / 4


def test_report_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    def normalise(text: str | None) -> str:
        return " ".join(["", *re.findall(r"\w+", (text or "").casefold()), ""])

    def contains_item(text: str, item: str) -> bool:
        return item in text if len(item.split()) >= 3 else item == text != " "

    items = {
        item_id: normalise(text)
        for item_id, text in read_rows(corpus, "benchmark", "item_id", "text")
    }
    expected = Counter(
        (
            doc_id,
            tuple(
                item_id
                for item_id, item_text in items.items()
                if contains_item(doc_text, item_text)
            ),
        )
        for doc_id, doc_text in (
            (row[0], normalise(row[1]))
            for row in read_rows(corpus, "documents", "doc_id", "text")
        )
    )
    report = jobs.benchmark_contamination(spark, corpus).collect()
    assert Counter((row.doc_id, tuple(row.item_ids)) for row in report) == expected
    assert all(row.contaminated == bool(row.item_ids) for row in report)


PLACEHOLDER_VALUES = {
    "#": ["3", "14", "15"],
    "@": ["Tobin", "Oskar", "Nia"],
    "%": ["miles", "hours"],
}


def reference_match(item: list[str], text: list[str]) -> tuple[int, int] | None:
    """Align the item with the text at every offset and return (matched, changed) token counts, or None if no match."""

    def mask_token(token: str) -> str:
        return next(
            (
                placeholder
                for placeholder, values in PLACEHOLDER_VALUES.items()
                if token in values
            ),
            token,
        )

    def is_consistent(pairs: list[tuple], placeholder: str, sides: list[int]) -> bool:
        slot_pairs = [pair for pair in pairs if mask_token(pair[0]) == placeholder]
        return sum(
            len(set(slot_pairs)) - len({pair[side] for pair in slot_pairs})
            for side in sides
        ) <= 0.2 * len(slot_pairs)

    matched = set()
    changed = set()
    masked_item = list(map(mask_token, item))
    masked_text = list(map(mask_token, text))
    for offset in range(-len(item), len(text)):
        starts = range(max(-offset, 0), len(item) - 7)
        match_starts = [
            start
            for start in starts
            if masked_item[start : start + 8] == masked_text[start + offset :][:8]
        ]
        pairs = {
            pos: (item[pos], text[pos + offset])
            for start in match_starts
            for pos in range(start, start + 8)
        }
        if is_consistent(list(pairs.values()), "@", [0, 1]) and is_consistent(
            list(pairs.values()), "%", [0]
        ):
            matched |= pairs.keys()
            changed |= {
                pos
                for pos, (item_token, text_token) in pairs.items()
                if item_token != text_token
            }
    return (
        (len(matched), len(changed))
        if len(matched) >= min(len(item), max(0.4 * len(item), 13))
        else None
    )


def test_random_reparameterisations_match_brute_force_alignment(spark):
    rng = random.Random(0)

    def fill_template(
        template: list[str], base: list[str] | None = None, resample_rate: float = 1.0
    ) -> list[str]:
        sampled = [
            rng.choice(PLACEHOLDER_VALUES.get(token, [token])) for token in template
        ]
        return [
            new if rng.random() < resample_rate else old
            for new, old in zip(sampled, base or sampled)
        ]

    phrases = [
        "@ buys",
        "# % of",
        "gives @ # each",
        "runs # %",
        "and then @ walks",
        "far",
    ]
    templates = [
        " ".join(["@ says", *rng.choices(phrases, k=rng.randint(5, 10))]).split()
        for _ in range(12)
    ]
    items = [fill_template(template) for template in templates if len(template) >= 8]
    texts = []
    for template, item in rng.choices(list(zip(templates, items, strict=True)), k=150):
        texts.append(
            fill_template(template, item, rng.choice([0, 0.1, 0.3, 1]))[
                rng.choice([0, 0, 5]) :
            ]
            + ["end"]
        )
    documents_df, benchmark_df = (
        create_documents_df(spark, enumerate(map(" ".join, token_lists)))
        for token_lists in (texts, items)
    )
    actual = find_benchmark_matches(
        documents_df,
        benchmark_df.toDF("item_id", "text"),
        MatchConfig(least_words=1, word_share=0),
    ).collect()
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if matches := [
            *filter(
                None,
                (
                    reference_match(variant, text)
                    for variant in (item, [*map(str.lower, item)])
                ),
            )
        ]:
            expected[doc_id, item_id] = max(
                matches, key=lambda match: (match[0], -match[1])
            )
    assert {
        (row.doc_id, row.item_id): (row.matched_tokens, row.changed_slots)
        for row in actual
    } == expected
    assert (
        20 < sum(changed > 0 for _, changed in expected.values())
        and len(dict(expected.keys())) < len(texts) - 10
    )
