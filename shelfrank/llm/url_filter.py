"""Allow or block URLs using only Spark expressions: apply a matching rule, or fall back to boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.functions.binding import let
from shelfrank.llm.boosted_classifier import (
    BoostedClassifier,
    BoostingParams,
    fit_classifier,
)
from shelfrank.llm.tables import columns_excluding, text_or_empty
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.session import run_concurrently
from shelfrank.sources.store import Scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Number of trailing DNS labels in each kind of host suffix.
_SUFFIX_DEPTHS = {"top_level": 1, "domain": 2}
_NUM_FOLDS = 5
_PRIOR_URL_COUNT = 10


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from after the first `://` up to `/`, `?` or `#`; empty without `://`."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def char_entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for an empty string."""
    length = F.length(text)

    def add_entropy_term(acc: Column, char: Column) -> Column:
        return acc - let(
            (length - F.length(replace(text, char))) / length, lambda p: p * log2(p)
        )

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature expressions, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": char_entropy(url),
        "host_entropy": char_entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "extension_length": F.length(
            regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree classifier and the host suffix statistics it uses alongside the lexical features.

    `suffixes` holds out-of-fold counts of labelled and blocked URLs per suffix, with folds assigned by host. A URL's
    features exclude its own fold, so every training example looks as if it came from an unseen host.
    """

    classifier: BoostedClassifier
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, params: BoostingParams = BoostingParams()
    ) -> UrlModel:
        """Train on all (url, blocked) rows with a non-null label. Duplicate rows add weight."""
        scratch = Scratch(labelled.sparkSession)
        urls = scratch.keep(
            _parse_urls(labelled, col("blocked").cast("boolean"))
        ).where(isnotnull("blocked"))
        base_rate = urls.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0

        def count_out_of_fold(condition: Column) -> Column:
            return array(
                *(
                    count_if(condition & (col("fold") != fold))
                    for fold in range(_NUM_FOLDS)
                )
            )

        suffix_counts = scratch.keep(
            urls.select(
                "fold",
                "blocked",
                explode(array_distinct(array(*_SUFFIX_DEPTHS))).alias("suffix"),
            )
            .groupBy("suffix")
            .agg(
                struct(
                    count_out_of_fold(lit(True)).alias("urls"),
                    count_out_of_fold(col("blocked")).alias("blocked"),
                )
            )
            .toDF("suffix", "counts")
        )
        examples, feature_names = _add_features(urls, suffix_counts, base_rate)
        return cls(
            fit_classifier(examples, feature_names, "blocked", params),
            suffix_counts,
            base_rate,
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row of `pages` (url), adding or replacing host, path, rule, verdict and block_probability.

    The matching rule with the longest combined host and path applies, with ties going to the first. If none matches,
    `rule` is null and the URL is blocked when its probability exceeds `threshold`; a model trained on empty input
    blocks nothing. A null URL is treated as empty, and a URL without `://` has an empty host and path.
    Classification depends only on the full URL, so duplicate rows are preserved and other columns pass through.
    Empty input produces empty output.
    """
    output_cols = ("host", "path", "rule", "verdict", "block_probability")
    urls = _parse_urls(
        pages, struct(*columns_excluding(pages, *output_cols)).alias("page")
    )
    scored = _add_features(urls, model.suffixes, model.blocked_share)[0].withColumns(
        {
            "block_probability": model.classifier.probability(),
            "fitting": _match_rule(rules),
        }
    )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": col("fitting.name"),
            "verdict": coalesce("fitting.verdict", prediction),
        }
    )
    return classified.select("page.*", *output_cols)


def evaluate_held_out_accuracy(
    labelled: DataFrame, params: BoostingParams = BoostingParams(), folds: int = 3
) -> DataFrame:
    """Cross-validate the model on labelled URLs (url, blocked), with folds grouped by host.

    Returns urls, precision, recall and accuracy for each `judge`: trees, and the constant baselines allow and block.
    A metric with a zero denominator is null. Unlabelled rows are excluded, and duplicate rows are counted.
    """
    if folds < 2:
        raise ValueError("holding out hosts needs at least two folds")
    fold = pmod(xxhash64(extract_host(text_or_empty("url"))), lit(folds))
    urls = Scratch(labelled.sparkSession).keep(
        labelled.select("url", col("blocked").cast("boolean"))
    )

    def predict_fold(fold_id: int) -> DataFrame:
        return classify_urls(
            urls.where(fold == fold_id),
            [],
            UrlModel.fit(urls.where(fold != fold_id), params),
        )

    def compute_metrics(classifier_name: str, verdict: Column) -> Column:
        predicted = verdict == BLOCK
        actual = col("blocked")
        count = F.count("blocked")
        return struct(
            lit(classifier_name).alias("judge"),
            count.alias("urls"),
            try_divide(
                count_if(predicted & actual), count_if(predicted & actual.isNotNull())
            ).alias("precision"),
            try_divide(count_if(predicted & actual), count_if(actual)).alias("recall"),
            try_divide(count_if(predicted == actual), count).alias("accuracy"),
        )

    verdicts = {"trees": col("verdict"), ALLOW: lit(ALLOW), BLOCK: lit(BLOCK)}
    predictions = reduce(
        DataFrame.union,
        run_concurrently(labelled.sparkSession, predict_fold, range(folds)),
    )
    return predictions.agg(
        array(*map(compute_metrics, verdicts, verdicts.values())).alias("judges")
    ).select(inline("judges"))


def _parse_urls(df: DataFrame, passthrough_col: Column) -> DataFrame:
    url = text_or_empty("url")
    urls = df.select(
        passthrough_col,
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    suffixes = {
        name: substring_index("host", ".", -depth)
        for name, depth in _SUFFIX_DEPTHS.items()
    }
    return urls.withColumns(suffixes | {"fold": pmod(F.hash("host"), lit(_NUM_FOLDS))})


def _add_features(
    urls: DataFrame, suffix_counts: DataFrame, base_rate: float
) -> tuple[DataFrame, list[str]]:
    features = lexical_features(col("url"), col("host"), col("path"))
    joined = urls
    for name in _SUFFIX_DEPTHS:
        joined = skew_aware_join(
            joined,
            suffix_counts.toDF(name, f"{name}_counts"),
            [name],
            "url",
            keys_from=urls,
        )
        counts, fold = col(f"{name}_counts"), col("fold")
        num_urls, num_blocked = (
            coalesce(get(counts[field], fold), lit(0)) for field in ("urls", "blocked")
        )
        features[f"{name}_urls"] = floor(log2(num_urls + 1))
        features[f"{name}_blocked_share"] = (
            num_blocked + _PRIOR_URL_COUNT * base_rate
        ) / (num_urls + _PRIOR_URL_COUNT)
    return joined.withColumns(features), list(features)


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(when(is_match, rule_struct))
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
