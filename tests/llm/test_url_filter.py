"""Test URL rules and trees against reference implementations, and the filter's held-out accuracy, on synthetic data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sin, sqrt, when

from shelfrank.llm import jobs
from shelfrank.llm.boosted_classifier import BoostingParams, Split, fit_classifier
from shelfrank.llm.page_labels import label_pages
from shelfrank.llm.tables import open_table
from shelfrank.llm.url_filter import (
    UrlModel,
    evaluate_held_out_accuracy,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    "HTTP://WWW.Example.COM/en/x",
    "http://www.example.com/EN/x",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/en",
    "http://example.com",
    "http://example.com?q=/en/",
    "http://example.com#/en/",
    "http://example.com:80/en/",
    "http://net/es/1?a=://b.com/",
    "http://É.internet/es/\n",
    "example.com/en/",
    "://com/",
]


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs with 1/30 label noise and three blocked categories, each identified by different features."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        category, words = rng.randrange(6), rng.choices(
            ["news", "shop", "garden", "travel", "recipe", "city"], k=9
        )
        host = (
            "".join(rng.choices("bcdxz0123456789", k=14))
            if category == 0
            else "".join(words[:2])
        )
        query = "&".join(
            f"{word}=1"
            for word in words[
                : rng.randint(5, 8) if category == 1 else rng.randint(0, 3)
            ]
        )
        suffix = rng.choice(["bad", "ugh"] if category == 2 else ["org", "edu", "dev"])
        url = f"https://{host}.{suffix}/{'/'.join(words[: rng.randint(1, 4)])}?{query}"
        rows.append((url, (category < 3) != (rng.random() < 1 / 30)))
    return rows


@pytest.fixture(scope="module")
def unfitted(spark) -> UrlModel:
    return UrlModel.fit(
        spark.createDataFrame([("https://example.com/", None)], LABELLED_URL_SCHEMA)
    )


def test_matching_rule_determines_verdict(spark, corpus):
    pages = open_table(spark, corpus, "pages")
    verdicts_df = jobs.url_verdicts(
        pages, pages.select("url", lit(False).alias("blocked"))
    )
    expected = Counter(
        (page_id, *reference_rule_match(url))
        for page_id, url in read_rows(corpus, "pages", "page_id", "url")
    )
    assert collect_row_counts(verdicts_df.drop("block_probability")) == expected


def test_classifies_edge_case_urls_and_preserves_extra_columns(
    spark, unfitted, as_if_large
):
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in EDGE_CASE_URLS], "url string")
    )
    verdicts_df = classify_urls(pages, jobs.URL_RULES, unfitted)
    assert collect_row_counts(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter((url, *reference_rule_match(url)) for url in EDGE_CASE_URLS)
    assert_extra_columns_preserved(verdicts_df, "host")


def test_lexical_features_match_hand_computed_values(spark):
    url = lit("ab://a-1.b/x/y%20.html?p=1&q=2#&")
    features = (
        spark.range(1)
        .withColumns(lexical_features(url, extract_host(url), extract_path(url)))
        .first()
        .asDict()
    )
    expected = {
        "url_length": 32,
        "host_length": 5,
        "path_length": 12,
        "query_length": 7,
        "host_depth": 2,
    }
    expected |= {
        "path_depth": 2,
        "digit_ratio": 5 / 32,
        "host_digit_ratio": 0.2,
        "host_entropy": math.log2(5),
    }
    expected |= {
        "parameters": 2,
        "host_hyphens": 1,
        "escapes": 1,
        "extension_length": 4,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_model_generalizes_to_unseen_urls(spark, as_if_large):
    model = UrlModel.fit(
        spark.createDataFrame(
            [*generate_labelled_urls(1, 3_000), (None, True)], LABELLED_URL_SCHEMA
        )
    )
    predictions = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 1_000), LABELLED_URL_SCHEMA),
        [],
        model,
    ).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) > 0.94 * len(predictions)
    used_features = {
        split.feature
        for tree in model.classifier.trees
        for split in tree.splits.values()
    }
    assert "top_level_blocked_share" in used_features and used_features & {
        "parameters",
        "query_length",
    }


def test_leaf_values_match_hand_computed_newton_step(spark):
    rows = [(1.0, False)] * 10 + [(2.0, True)] * 6 + [(None, True)] * 4
    train_df = spark.createDataFrame(rows, "x double, y boolean")
    (tree,) = fit_classifier(
        train_df, ["x"], "y", BoostingParams(trees=1, rate=0.5)
    ).trees
    assert tree.splits == {1: Split("x", 1.0)}
    assert tree.values == pytest.approx({2: -0.5 * 5 / 3.5, 3: 0.5 * 5 / 3.5})


def reference_boosting_probabilities(
    rows: list[tuple], params: BoostingParams
) -> list[float]:
    """Return each row's probability from boosting with exhaustive split search. The label is the last field."""
    positives = sum(row[-1] for row in rows)
    margins = [math.log((positives + 0.5) / (len(rows) - positives + 0.5))] * len(rows)

    def compute_step_and_score(indices: list[int]) -> tuple[float, float]:
        gradient = sum(rows[i][-1] - probabilities[i] for i in indices)
        step = gradient / (
            sum(probabilities[i] * (1 - probabilities[i]) for i in indices)
            + params.penalty
        )
        return step, step * gradient

    def split_into_leaves(indices: list[int], depth: int) -> list[list[int]]:
        best_score, best_children = (
            compute_step_and_score(indices)[1] + params.least_gain,
            None,
        )
        for feature in range(len(rows[0]) - 1) if depth else ():
            for threshold in sorted({rows[i][feature] for i in indices})[:-1]:
                children = [
                    [i for i in indices if (rows[i][feature] > threshold) == side]
                    for side in (0, 1)
                ]
                if (
                    score := sum(compute_step_and_score(child)[1] for child in children)
                ) > best_score:
                    best_score, best_children = score, children
        return (
            [
                leaf
                for child in best_children
                for leaf in split_into_leaves(child, depth - 1)
            ]
            if best_children
            else [indices]
        )

    for _ in range(params.trees):
        probabilities = [1 / (1 + math.exp(-margin)) for margin in margins]
        for leaf in split_into_leaves(list(range(len(rows))), params.depth):
            step = params.rate * compute_step_and_score(leaf)[0]
            for i in leaf:
                margins[i] += step
    return [1 / (1 + math.exp(-margin)) for margin in margins]


def test_trees_match_exhaustive_split_search(spark):
    rng = random.Random(3)
    params = BoostingParams(trees=3, depth=2)
    points = [(rng.randint(-9, 9) / 4, rng.randint(0, 20) * 1e3) for _ in range(300)]
    rows = [
        (x, z, rng.random() < (0.85 if (x > 0.3) == (z < 13_500) else 0.1))
        for x, z in points
    ]
    train_df = spark.createDataFrame(rows, "x double, z double, y boolean")
    model = fit_classifier(train_df, ["x", "z"], "y", params)
    actual = [
        probability for (probability,) in train_df.select(model.probability()).collect()
    ]
    assert len(model.trees) == 3 and actual == pytest.approx(
        reference_boosting_probabilities(rows, params), abs=1e-5
    )


def test_trees_are_independent_of_partitioning(spark):
    x = sin("id") * sqrt("id")
    noise = F.hash("id") % 7 == 0
    train_df = spark.range(30_000).select(
        x.alias("x"), ((F.abs(x) > 41) != noise).alias("y")
    )
    partitioned_dfs = train_df.coalesce(1), train_df.repartition(7)
    first, second = (
        fit_classifier(df, ["x"], "y", BoostingParams(trees=2, depth=2))
        for df in partitioned_dfs
    )
    assert first == second and len(first.trees) == 2


def test_pages_are_labelled_by_visible_text(spark):
    prose = "plain words " * 100
    labels = {
        f"<title>Best CASINO</title>{prose}": True,
        f"{prose}<footer class=x>&copy; <b>cheap-pills</b>": True,
        f"<h1>Cards</h1>{prose * 2_000}{' poker' * 9_000}": True,
        f"<h1>Cards</h1>{prose} poker": False,
        "<title>Spills of adulthood</title><a href='/casino'>x</a>": False,
        "<script>var a = '<h1>casino';</script><!-- viagra --><style>.porn {}": False,
        "<" * 50_000: False,
        "": None,
        None: None,
    }
    rows = [
        (f"http://casino.example/{index}" if index else None, html)
        for index, html in enumerate(labels)
    ] * 2
    pages = spark.createDataFrame(rows, "url string, html string").withColumn(
        "blocked", lit("a caller's own")
    )
    assert collect_row_counts(label_pages(pages)) == Counter(
        (url, labels[html]) for url, html in rows
    )


def test_job_classifies_every_page_without_overriding_rules(spark, corpus):
    verdicts_df = jobs.filter_page_urls(spark, corpus).drop("block_probability")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnull("rule"), "allow").otherwise(col("verdict"))
    )
    pages = read_rows(corpus, "pages", "page_id", "url")
    assert collect_row_counts(rule_verdicts_df) == Counter(
        (page_id, *reference_rule_match(url)) for page_id, url in pages
    )


def test_job_blocks_unfetched_urls_similar_to_spam_urls(spark, tmp_path):
    fetched = generate_labelled_urls(4, 2_000)
    unfetched = generate_labelled_urls(5, 500)
    pages = [
        (url, f"<h1>{'Jackpot' if is_spam else 'Recipes'}</h1>")
        for url, is_spam in fetched
    ]
    pages = [
        (page_id, *page)
        for page_id, page in enumerate([(url, None) for url, _ in unfetched] + pages)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = dict(
        jobs.filter_page_urls(spark, str(tmp_path))
        .select("page_id", "verdict")
        .collect()
    )
    assert (
        sum(
            (verdicts[page_id] == "block") == is_spam
            for page_id, (_, is_spam) in enumerate(unfetched)
        )
        > 0.9 * 500
    )


def test_trees_outperform_constant_baselines_on_held_out_hosts(spark):
    rows = generate_labelled_urls(6, 1_500)
    labelled_df = spark.createDataFrame(
        [*rows, ("https://unlabelled.example/", None)], LABELLED_URL_SCHEMA
    )
    metrics = {
        row.judge: row
        for row in evaluate_held_out_accuracy(
            labelled_df, BoostingParams(trees=2, rate=1.0), folds=2
        ).collect()
    }
    blocked_ratio = sum(blocked for _, blocked in rows) / len(rows)
    assert metrics["allow"][1:] == (1_500, None, 0, pytest.approx(1 - blocked_ratio))
    assert metrics["block"][1:] == (1_500, blocked_ratio, 1, blocked_ratio)
    assert min(metrics["trees"][2:]) > 0.9
