"""An exact self-join of documents by the Jaccard similarity of their word shingles."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    md5,
    struct,
    when,
)

from basketcast.llm.blocks import group_members, link_members
from basketcast.llm.expressions import total
from basketcast.llm.groups import deduplicate_by_key, with_group_aggregates
from basketcast.llm.shingles import shingle_sets
from basketcast.llm.signature_tree import SignatureForest
from basketcast.session import materialize

# Target size of a signature tree, in sets or tokens, whichever limit is reached first.
TREE_SETS = 768
TREE_TOKENS = 300_000


def jaccard_join(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of directly linked documents). Words are split on ASCII whitespace, and A-Z is lower-cased.

    Links are found by traversing pairs of signature trees. Prefix filtering distributes the trees across the
    cluster: sets are blocked together when they share one of their rarest shingles, which all similar sets do.
    Duplicates are collapsed first, so a group of them costs no more than a single document.

    Texts are never truncated, and a text with fewer than ``width`` words has one shingle. Null texts and texts
    without words have no shingles or links. Rows with a null ``doc_id`` are dropped, and for duplicate ids the
    greatest text is used. Other columns are ignored, and empty input returns no rows.
    """
    return _run_similarity_join(docs, width, threshold, link_members).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the same components as ``jaccard_join``, with the same edge-case handling, but without ``n_links``.

    Counting links requires comparing every pair in a cluster of near-duplicates. This skips already connected pairs.
    """
    return _run_similarity_join(docs, width, threshold, group_members).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id in each component from ``jaccard_components``."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        jaccard_components(docs, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "near-duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _run_similarity_join(
    docs: DataFrame, width: int, threshold: float, link_fn: Callable[..., DataFrame]
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sets = shingle_sets(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"), width
    )
    sets = materialize(
        _with_profiles(sets.withColumnRenamed("doc_id", "id"), ratio), "shingle-sets"
    )

    members = sets.select("id", "n_shingles", "copies_link", "profile")
    members = with_group_aggregates(
        members, ["profile"], "id", class_id=F.min("id"), copies=count("*")
    )
    members = materialize(members.drop("profile"), "set-members")
    representatives = (
        members.filter("id = class_id")
        .select("id", "class_id", "copies")
        .join(sets.filter("slack >= 0"), "id")
    )
    load = greatest(lit(1 / TREE_SETS), F.size("tokens") / TREE_TOKENS)
    classes = representatives.select(
        "class_id", "copies", "n_shingles", "tokens", "weights", load.alias("load")
    )
    classes = materialize(
        classes.join(_prefix_filter_blocks(representatives), "class_id"), "set-classes"
    )

    def compare(rows: pa.Table, left: slice, right: slice) -> np.ndarray:
        return SignatureForest(rows, ratio).similar(left, right)

    return link_fn(members, classes, compare, "n_shingles").withColumnRenamed(
        "id", "doc_id"
    )


def _with_profiles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Add ``slack`` (how many shared shingles a match may lack) and ``profile`` (a key for equivalent sets).

    Sets with the same size and shared tokens are equally similar to any other set. A set with negative slack
    cannot match anything, so its tokens are dropped.
    """
    size = col("n_shingles")
    n_shared = col("n_shared")
    can_match = col("slack") >= 0
    min_overlap = expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    sets = sets.withColumn("n_shared", total(col("weights")))
    sets = sets.withColumn("slack", n_shared - greatest(min_overlap, lit(1)))
    content_hash = md5(concat_ws(",", size, col("tokens").cast("array<string>")))
    return sets.select(
        "id",
        "n_shingles",
        "slack",
        when(can_match, col("tokens")).alias("tokens"),
        when(can_match, col("weights")).alias("weights"),
        when(can_match, content_hash)
        .otherwise(col("id").cast("string"))
        .alias("profile"),
        (
            can_match
            & (ratio.denominator * n_shared >= ratio.numerator * (2 * size - n_shared))
        ).alias("copies_link"),
    )


def _prefix_filter_blocks(sets: DataFrame) -> DataFrame:
    """Return ``class_id`` and its blocking keys (``blocks``), such that any two similar sets share a block.

    The first token that two similar sets share is in the prefix (the rarest tokens) of both. A token's blocking key
    is the id of the set with the longest prefix containing it, so a cluster of near-duplicates produces few blocks
    despite having many tokens.
    """
    prefixes = sets.select("class_id", _prefix_tokens().alias("rarest"))
    postings = prefixes.select(
        "class_id", F.size("rarest").alias("reach"), explode("rarest").alias("token")
    )
    longest_prefix = F.max(struct("reach", "class_id"))
    postings = with_group_aggregates(
        materialize(postings, "rare-tokens"),
        ["token"],
        "class_id",
        n_holders=count("*"),
        hub=longest_prefix,
    )
    return (
        postings.filter("n_holders > 1")
        .groupBy("class_id")
        .agg(collect_set("hub.class_id").alias("blocks"))
    )


def _prefix_tokens() -> Column:
    """Return the shortest prefix of ``tokens`` whose total weight exceeds ``slack``."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        extended = struct(
            (acc["count"] + 1).alias("count"), (acc["weight"] + weight).alias("weight")
        )
        return when(acc["weight"] > col("slack"), acc).otherwise(extended)

    initial = struct(lit(0).alias("count"), lit(0).alias("weight"))
    return F.slice("tokens", 1, aggregate("weights", initial, extend_prefix)["count"])
