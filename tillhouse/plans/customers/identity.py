"""Entity resolution: find customer IDs that belong to the same buyer."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.text import normalize_text, concat_matching_names
from tillhouse.operators.bloom import split_by_keys
from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.skew import salted_join
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize

# Prior log-odds that two candidate accounts match, and the weight that each piece of evidence adds.
PRIOR_LOG_ODDS = -9.5
EVIDENCE_WEIGHTS = {
    "same id": 14.0,
    "same name": 7.0,
    "similar name": 4.5,
    "part of name": 2.0,
    "same postal code": 4.0,
    "same segment": 2.0,
    "one after the other": 3.0,
}
# The highest-scoring combination of evidence possible for two different IDs.
_STRONGEST_EVIDENCE = (
    "same name",
    "same postal code",
    "same segment",
    "one after the other",
)
ACCOUNTS_PER_TILE = 256
# Each variant explodes into about 20 blocking keys, which Spark does not account for when sizing tasks.
_VARIANTS_PER_TASK = 20_000

# Accented Latin letters and their base letters under Unicode NFD decomposition.
_ACCENTED_CHARS = "".join(
    c for c in map(chr, range(0xE0, 0x180)) if len(unicodedata.normalize("NFD", c)) > 1
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked, directly or transitively, by a shared name and postal code."""
    name = F.regexp_replace(normalize_text("customer_name"), " {2,}", " ")
    postal_code = F.trim("postal_code")
    match_key = F.when((name != "") & (postal_code != ""), F.array(name, postal_code))
    lines = order_feed(spark, data_dir).filter(not_null("customer_id"))
    customer_keys = lines.select(
        F.col("customer_id").alias("node"), match_key.alias("mark")
    )
    return group_by_shared_keys(customer_keys).toDF(
        "customer_id", "group_id", "group_size"
    )


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID pairs that likely belong to one buyer despite typos or name or address changes, scored from 0 to 1."""
    return probable_matches(to_typed_lines(order_feed(spark, data_dir)))


def probable_matches(
    lines: DataFrame, min_score: float = 0.5, tile: int = ACCOUNTS_PER_TILE
) -> DataFrame:
    """Return all account pairs that share a blocking key and score at least ``min_score``, with their evidence.

    Matching uses every name, postal code and segment in an account's history. The score decreases with the
    size of the pair's smallest shared block, so a block is skipped only if it is too large for even the
    strongest evidence to reach ``min_score``. Large blocks are compared in tiles of about ``tile`` accounts.
    """
    variants = materialize(_account_variants(lines))
    attributes = materialize(_account_attributes(variants))
    accounts = variants.groupBy("customer_id").agg(
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
        F.max(
            F.struct(F.isnotnull("name"), "lines", "customer_name")
        ).customer_name.alias("usual_name"),
        F.count("*").alias("variants"),
    )
    pairs = _candidate_pairs(variants, min_score, tile)
    for side in ("one", "other"):
        account = F.struct(
            "opened", "customer_id", "closed", "usual_name", "variants"
        ).alias(side)
        pairs = salted_join(
            pairs,
            accounts.select(F.col("customer_id").alias(f"{side}_id"), account),
            [f"{side}_id"],
        )
    pairs = _with_shared_attributes(materialize(pairs), attributes)
    pairs = pairs.withColumns(
        {"earlier": F.least("one", "other"), "later": F.greatest("one", "other")}
    )

    log_odds = PRIOR_LOG_ODDS - F.ln(F.col("crowd") - 1)
    for name, weight in EVIDENCE_WEIGHTS.items():
        log_odds += F.when(F.col(name), weight).otherwise(0)
    scored = pairs.withColumns(_evidence_conditions()).select(
        F.col("earlier.customer_id").alias("earlier_customer_id"),
        F.col("later.customer_id").alias("later_customer_id"),
        F.col("earlier.usual_name").alias("earlier_name"),
        F.col("later.usual_name").alias("later_name"),
        concat_matching_names({name: F.col(name) for name in EVIDENCE_WEIGHTS}).alias(
            "evidence"
        ),
        F.round(1 / (1 + F.exp(-log_odds)), 4).alias("match_score"),
    )
    return scored.filter(F.col("match_score") >= min_score)


def _account_variants(lines: DataFrame) -> DataFrame:
    """Return one row per customer ID and attribute combination, with its active period and normalized attributes."""
    customer_lines = lines.filter(not_null("customer_id"))
    variants = customer_lines.groupBy(
        "customer_id", "customer_name", "postal_code", "segment"
    ).agg(
        F.min("order_date").alias("opened"),
        F.max("order_date").alias("closed"),
        F.count("*").alias("lines"),
    )
    clean_name = F.translate(
        normalize_text(F.regexp_replace("customer_name", r"[\s\u00a0]+", " ")),
        _ACCENTED_CHARS,
        _UNACCENTED_CHARS,
    )
    normalized = {
        "name": clean_name,
        "postal_code": normalize_text("postal_code"),
        "segment": normalize_text("segment"),
    }
    return variants.withColumns(
        {name: F.nullif(value, F.lit("")) for name, value in normalized.items()}
    )


def _account_attributes(variants: DataFrame) -> DataFrame:
    """Return each distinct attribute ``value`` per account, with the ``kind`` of evidence a match on it provides."""
    values = [
        ("same name", "name"),
        ("same postal code", "postal_code"),
        ("same segment", "segment"),
    ]
    values += [("part of name", part) for part in _first_and_last_name(F.col("name"))]
    entries = F.array(
        *(
            F.named_struct(F.lit("kind"), F.lit(kind), F.lit("value"), value)
            for kind, value in values
        )
    )
    return (
        variants.select("customer_id", F.inline(entries))
        .filter(not_null("value"))
        .distinct()
    )


def _candidate_pairs(variants: DataFrame, min_score: float, tile: int) -> DataFrame:
    """Generate candidate ID pairs with their smallest shared block size (``crowd``) and a name ``typo`` flag.

    Names that are one typo apart match after deleting one character from either or both. Pairs that cannot
    reach ``min_score`` are pruned in the task that generates them, so they are never shuffled.
    """
    name = F.col("name")
    deletion_keys = F.transform(
        F.sequence(F.lit(1), F.length(name) + 1),
        lambda pos: F.overlay(name, F.lit(""), pos, 1),
    )
    postal_keys = F.array(
        *(
            F.concat(part, F.lit("@"), "postal_code")
            for part in (name, *_first_and_last_name(name))
        )
    )
    key_exprs = {
        "name": deletion_keys,
        "place": postal_keys,
        "id": F.array(normalize_text("customer_id")),
    }
    details = variants.select("customer_id", "name", "postal_code")
    num_partitions = max(
        variants.sparkSession.sparkContext.defaultParallelism,
        variants.count() // _VARIANTS_PER_TASK,
    )
    with_signatures = salted_join(
        details, _account_signatures(variants), ["customer_id"]
    ).repartition(num_partitions, "customer_id", "name")
    exploded = with_signatures.select(
        "*",
        F.explode(
            F.map_from_arrays(F.lit(list(key_exprs)), F.array(*key_exprs.values()))
        ),
    )
    exploded = exploded.select(
        *with_signatures.columns, F.col("key").alias("kind"), F.explode("value")
    ).filter(not_null("col"))
    keyed = exploded.select(
        "customer_id", "name", "outline", "kind", F.xxhash64("kind", "col").alias("key")
    )

    blocks = (
        keyed.groupBy("kind", "key")
        .agg(F.count_distinct("customer_id").alias("count"))
        .filter("count > 1")
    )
    same_id_weight = F.when(
        F.col("kind") == "id", EVIDENCE_WEIGHTS["same id"]
    ).otherwise(0)
    max_log_odds = (
        PRIOR_LOG_ODDS
        + sum(map(EVIDENCE_WEIGHTS.get, _STRONGEST_EVIDENCE))
        + same_id_weight
    )
    can_match = (
        F.round(1 / (1 + (F.col("count") - 1) * F.exp(-max_log_odds)), 4) >= min_score
    )
    blocks = materialize(blocks.filter(can_match).drop("kind"))
    candidates = split_by_keys(keyed.drop("kind"), blocks, ["key"])[0].distinct()
    members = salted_join(candidates, blocks, ["key"], key_rows=blocks)
    num_tiles = F.ceil(F.col("count") / tile)
    members = materialize(members)
    left = members.select(
        "key",
        "count",
        "customer_id",
        "name",
        "outline",
        F.pmod(F.xxhash64("customer_id"), num_tiles),
    )
    right = members.select(
        "key",
        "customer_id",
        "name",
        "outline",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
    )
    # A block that is too large for the pair to reach min_score may still be the only one that detects its typo.
    is_typo_candidate = _can_reach_min_score(F.lit(2), min_score) & _one_typo_apart(
        "one_name", "other_name"
    )
    return materialize(
        left.toDF("key", "count", "one_id", "one_name", "one", "tile")
        .join(
            right.toDF("key", "other_id", "other_name", "other", "tile"),
            ["key", "tile"],
        )
        .filter(
            (F.col("one_id") < F.col("other_id"))
            & (_can_reach_min_score(F.col("count"), min_score) | is_typo_candidate)
        )
        .groupBy("one_id", "other_id")
        .agg(
            F.min("count").alias("crowd"),
            F.bool_or(_one_typo_apart("one_name", "other_name")).alias("typo"),
        )
    )


def _account_signatures(variants: DataFrame) -> DataFrame:
    """Build a fixed-size signature (``outline``) per account: its active period and 64-bit masks of hashed values."""

    def build_bitmask(name: str, seed: int = 0) -> Column:
        return F.bit_or(
            F.when(not_null(name), F.expr(f"shiftleft(1L, hash({name}, {seed}) & 63)"))
        )

    signature = F.struct(
        *(
            build_bitmask(name).alias(name)
            for name in ("name", "postal_code", "segment")
        ),
        build_bitmask("postal_code", seed=1).alias("postal_code_again"),
        F.hash(normalize_text("customer_id")).alias("id"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )
    return variants.groupBy("customer_id").agg(signature.alias("outline"))


def _can_reach_min_score(block_size: Column, min_score: float) -> Column:
    """Check whether the score's upper bound, given the signatures ``one`` and ``other``, reaches ``min_score``."""

    def bitmasks_overlap(field: str) -> Column:
        return F.expr(f"(one.{field} & other.{field}) != 0")

    possible_evidence = {
        "same id": F.expr("one.id = other.id"),
        "same postal code": bitmasks_overlap("postal_code")
        & bitmasks_overlap("postal_code_again"),
        "same segment": bitmasks_overlap("segment"),
        "one after the other": F.expr(
            "one.closed <= other.opened OR other.closed <= one.opened"
        ),
    }
    log_odds = F.when(
        bitmasks_overlap("name"), EVIDENCE_WEIGHTS["same name"]
    ).otherwise(EVIDENCE_WEIGHTS["similar name"])
    for name, condition in possible_evidence.items():
        log_odds += F.when(condition, EVIDENCE_WEIGHTS[name]).otherwise(0)
    # Allow a tolerance because final scores are rounded to four decimal places before comparison.
    return (
        1 / (1 + (block_size - 1) * F.exp(-PRIOR_LOG_ODDS - log_odds))
        >= min_score - 1e-4
    )


def _with_shared_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the attribute kinds on which both accounts match, using the account with fewer variants as the probe side."""
    id_cols = ["one_id", "other_id"]
    left_is_smaller = F.col("one.variants") <= F.col("other.variants")
    probe_id, lookup_id = (
        F.when(left_is_smaller, F.col(a)).otherwise(F.col(b))
        for a, b in (id_cols, id_cols[::-1])
    )
    probes = pairs.select(
        *id_cols, probe_id.alias("customer_id"), lookup_id.alias("asked_id")
    ).join(attributes, "customer_id")
    shared = salted_join(
        probes,
        attributes.toDF("asked_id", "kind", "value"),
        ["asked_id", "kind", "value"],
        "left_semi",
    )
    return pairs.join(
        shared.groupBy(*id_cols).agg(F.collect_set("kind").alias("shared")),
        id_cols,
        "left",
    )


def _one_typo_apart(a: str, b: str) -> Column:
    is_anagram = F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, ""))
    return (F.col(a) != F.col(b)) & (
        (F.levenshtein(a, b, 1) >= 0) | ((F.levenshtein(a, b, 2) >= 0) & is_anagram)
    )


def _evidence_conditions() -> dict[str, Column]:
    """Return a condition for each entry in :data:`EVIDENCE_WEIGHTS`; only the strongest name match applies."""

    def has_match(kind: str) -> Column:
        return F.array_contains("shared", kind).eqNullSafe(True)

    similar_name = has_match("same name") | F.col("typo").eqNullSafe(True)
    return {
        "same id": normalize_text("one_id") == normalize_text("other_id"),
        "same name": has_match("same name"),
        "similar name": similar_name & ~has_match("same name"),
        "part of name": has_match("part of name") & ~similar_name,
        "same postal code": has_match("same postal code"),
        "same segment": has_match("same segment"),
        "one after the other": F.col("earlier.closed") <= F.col("later.opened"),
    }


def _first_and_last_name(name: Column) -> tuple[Column, Column]:
    return F.substring_index(name, " ", 1), F.substring_index(name, " ", -1)
