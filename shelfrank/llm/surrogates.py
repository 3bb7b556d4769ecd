"""Pseudonymisation of PII with format-preserving surrogates, implemented with native Spark expressions only.

Each entity in the corpus gets one surrogate, derived from a keyed hash. A surrogate that collides with a real entity
in the corpus, or with another entity's surrogate, is regenerated. Mentions of the same entity therefore stay
consistent, and distinct entities stay distinct.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_distinct,
    explode,
    get,
    initcap,
    inline_outer,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    mode,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from shelfrank.functions.binding import let
from shelfrank.llm.entities import (
    GENDERS,
    INITIAL,
    SURNAME,
    EntityDetector,
    extract_capitalised_words,
    normalise_mention,
    format_like_mention,
    classify_following_word,
    generate_surrogate_initial,
    spans,
    build_token_pattern,
)
from shelfrank.llm.names import GIVEN_NAMES
from shelfrank.llm.tables import document_key, join_sparse_findings
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.sources.store import Scratch

_ATTEMPTS_PER_ROUND = 4
_MAX_ATTEMPTS = 256
# A word is learned as a name if it is part of a full name in at least this fraction of the documents that capitalise it.
_MIN_NAME_USAGE_RATIO = 0.02
# SHA-512 block size and the HMAC inner and outer pad bytes (RFC 2104).
_HMAC_BLOCK = 128
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `documents` (doc_id, text) with surrogates, returning every row with `n_entities` added or replaced.

    Email and IP addresses and phone, card, social security and bank account numbers keep their format and valid check
    digits. Names keep their script and gender. A name starts after a title or at one of the `given_names`, and includes
    all capitalised words and initials that follow. Its words are replaced throughout the document. Words from a full
    name are also learned and replaced in all other documents, unless they are used far more often as non-names.
    There are too few possible initials to keep their surrogates unique.

    Surrogates are deterministic for a given key and corpus. If no key is given, one is derived from all entities in
    the corpus and is as hard to guess as they are. Query plans expose the padded key, so treat event logs as being
    as sensitive as the key itself.

    Null, empty and PII-free texts are unchanged and have 0 entities. Each row is processed on its full text, even if
    doc_id is null or duplicated. Other columns are unchanged, and empty input returns an empty result.
    """
    scratch = Scratch(documents.sparkSession)
    detector = EntityDetector(given_names)
    kind, mention = col("kind"), col("mention")
    # Materialise before the explode, or Spark would scan each text twice to filter out those without mentions.
    doc_spans = scratch.keep(
        documents.select(document_key().alias("key"), spans(col("text")).alias("spans"))
    )
    mentions = _extract_mentions(
        doc_spans.select("key", posexplode("spans").alias("number", "span")),
        detector,
        scratch,
    )
    # A word gets a single surrogate, even if it appears as both a given name and a surname.
    family = when(kind.isin(*GENDERS, SURNAME), "name").otherwise(kind)
    identities = mentions.groupBy(family.alias("family"), "identity").agg(
        mode(kind, True).alias("kind")
    )
    identities = scratch.keep(identities.select("kind", "identity"))
    surrogates = assign_surrogates(
        identities, detector, key or _derive_corpus_key(identities), scratch
    )
    surrogates = surrogates.withColumn("family", family)
    mentions = mentions.select(
        "key", mention, family.alias("family"), "identity"
    ).distinct()

    entry = struct(
        mention,
        format_like_mention(kind, mention, col("surrogate")).alias("replacement"),
    )
    replacements = (
        skew_aware_join(mentions, surrogates, ["family", "identity"], "key", "inner")
        .groupBy("key")
        .agg(
            collect_list(entry).alias("entries"),
            size(collect_set("surrogate")).alias("entities"),
        )
    )
    return join_sparse_findings(
        documents,
        document_key(),
        scratch.keep(replacements),
        lambda finding: {
            "text": when(finding.isNull(), col("text")).otherwise(
                _replace_mentions(col("text"), finding["entries"])
            ),
            "n_entities": coalesce(finding["entities"], lit(0)).cast("long"),
        },
    )


def _extract_mentions(
    spans_df: DataFrame, detector: EntityDetector, scratch: Scratch
) -> DataFrame:
    """Return the materialised key, mention, kind and identity of every entity in the documents' numbered spans."""
    kind = col("kind")
    mention = col("mention")
    columns = ["key", "mention", "kind", "identity"]
    candidate_spans = spans_df.where(detector.may_hold_entity(col("span")))
    detected = candidate_spans.select(
        "key", inline_outer(detector.words(col("span")))
    ).where(isnotnull(kind))
    detected = scratch.keep(
        detected.withColumn("identity", normalise_mention(kind, mention))
    )
    full_name_words = detected.where(col("is_full_name") & (kind != INITIAL)).groupBy(
        "identity"
    )
    known_names = scratch.keep(
        full_name_words.agg(
            mode(kind, True).alias("kind"), count_distinct("key").alias("as_name")
        )
    )
    if known_names.isEmpty():
        return detected.select(columns)

    words = spans_df.select(
        "key",
        "number",
        posexplode(extract_capitalised_words(col("span"))).alias("place", "mention"),
    )
    words = words.withColumn("identity", initcap(mention))
    matched_words = scratch.keep(
        skew_aware_join(words, known_names, ["identity"], "key", "inner")
    )
    doc_counts = matched_words.groupBy("identity", "as_name").agg(
        count_distinct("key").alias("documents")
    )
    learned_names = scratch.keep(
        doc_counts.where(
            col("as_name") >= _MIN_NAME_USAGE_RATIO * col("documents")
        ).select("identity")
    )
    name_mentions = scratch.keep(
        skew_aware_join(matched_words, learned_names, ["identity"], "key", "semi")
    )
    name_starts = (
        name_mentions.where(kind.isin(*GENDERS))
        .groupBy("key", "number")
        .agg(F.min("place").alias("start"))
    )
    following_words = (
        words.join(name_starts, ["key", "number"])
        .where("place > start")
        .withColumn("kind", classify_following_word(mention))
    )
    return scratch.keep(
        detected.select(columns)
        .union(name_mentions.select(columns))
        .union(following_words.select(columns))
    )


def assign_surrogates(
    identities: DataFrame, detector: EntityDetector, key: str, scratch: Scratch
) -> DataFrame:
    """Assign a surrogate to each distinct entity (kind, identity).

    Except for initials, surrogates are unique and never equal a real entity.
    """
    kind, identity = col("kind"), col("identity")
    candidate = detector.candidate(
        kind, identity, col("attempt"), partial(keyed_hash, key)
    )
    surrogate_initial = generate_surrogate_initial(
        identity, keyed_hash(key, kind, identity)
    ).alias("surrogate")
    pending = identities.where(kind != INITIAL)
    assigned = identities.where(kind == INITIAL).select("*", surrogate_initial)
    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_ROUND):
        attempts = pending.withColumn(
            "attempt",
            explode(
                lit(list(range(first_attempt, first_attempt + _ATTEMPTS_PER_ROUND)))
            ),
        )
        candidates = scratch.keep(attempts.withColumn("surrogate", candidate))

        reserved = identities.select(identity.alias("surrogate")).union(
            assigned.select("surrogate")
        )
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", kind, identity)).alias("claim")
        )
        accepted = scratch.keep(
            unique_candidates.join(reserved, "surrogate", "anti")
            .groupBy("claim.kind", "claim.identity")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = assigned.union(accepted)
        pending = scratch.keep(pending.join(accepted, ["kind", "identity"], "anti"))
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def keyed_hash(key: str, *values: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-512 of the newline-joined values."""
    key_bytes = key.encode()
    key_bytes = (
        hashlib.sha512(key_bytes).digest()
        if len(key_bytes) > _HMAC_BLOCK
        else key_bytes
    ).ljust(_HMAC_BLOCK, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_bytes)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    message = concat_ws("\n", *values).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 512))), 512)


def _derive_corpus_key(identities: DataFrame) -> str:
    digest = sha2(concat_ws("\n", "kind", "identity"), 256)
    parts = (
        bit_xor(conv(substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    )
    return str(tuple(identities.agg(*parts).first()))


def _replace_mentions(text: Column, entries: Column) -> Column:
    """Replace every token in the text that matches a mention in `entries`."""
    # Spark map lookups are linear scans, so hash the n entries into about sqrt(n) buckets with one map each.
    num_buckets = ceil(sqrt(size(entries))).cast("int")

    def get_bucket(token: Column) -> Column:
        return pmod(F.hash(token), num_buckets)

    def build_bucket_map(bucket: Column) -> Column:
        return map_from_entries(
            F.filter(entries, lambda entry: get_bucket(entry["mention"]) == bucket)
        )

    def rewrite_text(maps: Column) -> Column:
        def replace_token(separator: Column, token: Column) -> Column:
            return concat_ws(
                "",
                separator,
                coalesce(try_element_at(get(maps, get_bucket(token)), token), token),
            )

        separators = split(text, build_token_pattern())
        tokens = regexp_extract_all(text, lit(build_token_pattern()), 0)
        return array_join(zip_with(separators, tokens, replace_token), "")

    return let(
        transform(sequence(lit(0), num_buckets - 1), build_bucket_map), rewrite_text
    )
