"""Fuzzy matching of duplicate accounts registered with slightly different email addresses.

Addresses that are one typo apart share a blocking key: the text around the typo. Blocks are not
self-joined. Each account is indexed by country and age, and looks up the smallest id for every
compatible country and age, so the cost is linear in the number of accounts regardless of block
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.functions.emails import address, normalize_email
from cupel.operators.dedup import keep_first
from cupel.operators.skew import skew_join
from cupel.operators.steps import stack
from cupel.sources.workspace import Workspace

# A user may be a year or two older when they register again.
_MAX_AGE_GAP = 2


def find_fuzzy_duplicates(
    workspace: Workspace, df: DataFrame, max_users: int
) -> DataFrame:
    """Find pairs of ids whose email addresses differ only in formatting or by one typo.

    ``df`` has ``id``, ``email``, ``age``, ``country`` and ``seen_at``; unknown attributes are
    null. A pair is reported once, as ``id`` and the smaller ``duplicate_of``, with both addresses,
    the kind of ``difference`` and the evidence: ``same_country``, ``age_gap`` and a ``confidence``
    that is high if both agree, medium if one is unknown and low if both are.

    Pairs with conflicting attributes are excluded. When several accounts match, each is paired with
    the smallest id rather than with all the others. The pairs still connect every id to all its
    plausible matches, directly, transitively or through an exact address match.

    An address shared by more than ``max_users`` ids is treated as a placeholder. Each of these ids
    is reported without a match, with the difference ``placeholder``.
    """
    all_accounts = workspace.materialize(_build_accounts(df))
    overused = (
        all_accounts.groupBy("address")
        .count()
        .filter(col("count") > max_users)
        .drop("count")
    )
    placeholders = skew_join(all_accounts, overused, ["address"], "semi").selectExpr(
        "id", "spellings[0] AS email", "'placeholder' AS difference"
    )
    eligible_accounts = workspace.materialize(
        skew_join(all_accounts, overused, ["address"], "anti")
    )
    blocks = workspace.materialize(_shared_blocking_keys(eligible_accounts))
    accounts = workspace.materialize(
        eligible_accounts.join(blocks, "address_hash", "semi")
    )
    workspace.release(eligible_accounts)
    members = accounts.select("address_hash", "account", "id", "country", "age")
    pairs = (
        _candidate_pairs(members.join(blocks, "address_hash"))
        .join(accounts.alias("a"), expr("a.account = later"))
        .join(accounts.alias("b"), expr("b.account = earlier"))
        .filter("NOT arrays_overlap(a.spellings, b.spellings)")
        # Blocks and accounts were joined on hashes, so filter out any hash collisions.
        .filter("levenshtein(a.address, b.address, 2) >= 0")
    )
    classified_pairs = pairs.selectExpr(
        "a.id AS id",
        "b.id AS duplicate_of",
        "a.spellings[0] AS email",
        "b.spellings[0] AS matched_email",
        """CASE WHEN a.address = b.address THEN 'formatting'
                WHEN length(a.address) <> length(b.address) THEN 'missing_character'
                WHEN levenshtein(a.address, b.address, 1) = 1 THEN 'wrong_character'
                ELSE 'swapped_characters' END AS difference""",
        "a.country = b.country AS same_country",
        "abs(bigint(a.age) - b.age) AS age_gap",
    )
    null_count = isnull("same_country").cast("int") + isnull("age_gap").cast("int")
    best_pairs = keep_first(
        classified_pairs, ["id", "duplicate_of"], [null_count, "email", "matched_email"]
    )
    exact_links = _exact_links(accounts)
    matches = best_pairs.join(exact_links, exact_links.columns, "anti")
    confidence = lit(["high", "medium", "low"])[null_count]
    return stack(matches.withColumn("confidence", confidence), placeholders)


def _build_accounts(df: DataFrame) -> DataFrame:
    """Return one row per id and normalized address, with its spellings and latest known attributes."""

    def latest_non_null(name: str) -> Column:
        timestamped = when(isnotnull(name), struct("seen_at", name))
        return F.max(timestamped)[name].alias(name)

    spelling = address(col("email"))
    accounts = (
        df.withColumn("address", normalize_email(col("email")))
        .filter("id IS NOT NULL AND address LIKE '_%@_%'")
        .groupBy("id", "address")
        .agg(
            sort_array(collect_set(spelling)).alias("spellings"),
            latest_non_null("age"),
            latest_non_null("country"),
        )
    )
    return accounts.withColumns(
        {"account": xxhash64("id", "address"), "address_hash": xxhash64("address")}
    )


def _shared_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Return each ``address_hash`` with every ``block`` it shares with another address or spelling.

    Only hashes are shuffled, once per distinct address regardless of how many accounts use it.
    """
    addresses = accounts.groupBy("address_hash", "address").agg(
        (F.min(xxhash64("spellings")) < F.max(xxhash64("spellings"))).alias("respelt")
    )
    # Two addresses are one typo apart only if deleting at most one character from each makes them
    # equal. This cheaper prefilter eliminates most addresses.
    candidates = _assign_blocks(addresses, "xxhash64(head || substr(rest, 2))").select(
        "address_hash"
    )
    typo_blocks = _assign_blocks(
        addresses.join(candidates.distinct(), "address_hash", "semi"),
        "xxhash64(head, '', rest)",
        "xxhash64(head, '', substr(rest, 2))",
        "xxhash64(head, least(left(rest, 2), reverse(left(rest, 2))), substr(rest, 3))",
    )
    format_blocks = addresses.filter("respelt").selectExpr(
        "address_hash", "address_hash AS block"
    )
    return typo_blocks.union(format_blocks)


def _assign_blocks(addresses: DataFrame, *block_exprs: str) -> DataFrame:
    """Compute blocking keys at every ``head``/``rest`` split and keep those shared across addresses.

    Addresses in a block differ by one character, so the alphabet size bounds each window partition.
    """
    window = Window.partitionBy("block")
    is_shared = F.min("address_hash").over(window) < F.max("address_hash").over(window)
    explode_expr = f"explode(array_distinct(array({', '.join(block_exprs)}))) AS block"
    return (
        addresses.withColumn("at", expr("explode(sequence(0, length(address)))"))
        .selectExpr(
            "address_hash",
            "left(address, at) AS head",
            "substr(address, at + 1) AS rest",
        )
        .selectExpr("address_hash", explode_expr)
        .withColumn("shared", is_shared)
        .filter("shared")
        .drop("shared")
    )


def _candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each account with the lowest-id account per compatible slot; ``later`` has the larger id."""
    age = col("age").cast("bigint")
    compatible_values = {
        "country": array("country"),
        "age": sequence(age - _MAX_AGE_GAP, age + _MAX_AGE_GAP),
    }
    index_df = probe_df = members
    for attribute, values in compatible_values.items():
        own_slot = coalesce(_slot_key(col(attribute)), lit("unknown"))
        index_df = index_df.withColumn(attribute, explode(array(own_slot, lit("any"))))
        slots = array_append(transform(values, _slot_key), "unknown")
        probe_slots = when(isnull(attribute), lit(["any"])).otherwise(slots)
        probe_df = probe_df.withColumn(attribute, explode(probe_slots))

    join_keys = ["block", *compatible_values]
    representatives = index_df.groupBy(join_keys).agg(
        F.min(struct("id", "account")).alias("head")
    )
    return (
        probe_df.join(representatives, join_keys)
        .filter("id <> head.id")
        .selectExpr(
            "if(id > head.id, account, head.account) AS later",
            "if(id > head.id, head.account, account) AS earlier",
        )
        .distinct()
    )


def _slot_key(value: Column) -> Column:
    """Return a non-null value's slot key, prefixed so it cannot collide with ``unknown`` or ``any``."""
    return concat(lit("="), value.cast("string"))


def _exact_links(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("id", "explode(spellings) AS spelling").selectExpr(
        "id", "min(id) OVER (PARTITION BY spelling) AS duplicate_of"
    )
