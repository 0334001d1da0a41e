"""Generate candidate node pairs for verification from the posting lists of their prefix shingles.

A posting is one node's entry in a shingle's posting list. Two postings match if they pass the size
and parity filters, and two nodes are a candidate pair if they have as many matches as their
prefixes require. Long posting lists are split into tiles, each with its own join key.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from duetally.llm.documents import stored
from duetally.llm.prefixes import PARITY_WORDS
from duetally.operators.joins import salted_lookup_join, add_key_aggregates

# Approximate number of postings on each side of a tile's join.
TILE_ROWS = 512


def build_postings(
    nodes: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Return one row per node and prefix shingle, with the maximum partner size in `reach`.

    If the shingle is among the first matches with a partner, their overlap is at most those matches
    plus the shingles that follow it. A larger partner needs a larger overlap, which bounds its size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = "least(n_shingles, n_shingles - n_unique - position + matches - 1)"
    return nodes.select("*", posexplode("prefix").alias("position", "shingle")).select(
        "shingle",
        "node",
        "n_shingles",
        "matches",
        expr(
            f"({numerator + denominator} * {max_overlap}) div {numerator} - n_shingles AS reach"
        ),
        *extra_cols,
    )


def anchor_candidates(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one anchor per node, in `other`.

    Of the nodes that rank first by `commonness` in enough of this node's posting lists, the anchor
    is the highest ranked.
    """
    numerator, denominator = threshold.as_integer_ratio()
    rank_key = struct("commonness", col("node").alias("other"), "matches", "n_shingles")
    postings_with_head = add_key_aggregates(
        build_postings(nodes, threshold, "commonness"),
        ["shingle"],
        "node",
        {"head": F.max(rank_key), "entries": count("*")},
        refine=lambda list_stats: list_stats.filter("entries > 1"),
        how="inner",
    )
    sizes = "n_shingles, head.n_shingles"
    return (
        postings_with_head.filter("node != head.other")
        .filter(f"{numerator} * greatest({sizes}) <= {denominator} * least({sizes})")
        .groupBy("node", "matches", "head")
        .count()
        .filter("count >= least(matches, head.matches)")
        .groupBy("node")
        .agg(F.max("head")["other"].alias("other"))
    )


@dataclass(frozen=True)
class OpenLists:
    """Materialised postings that may still match a node with a different label.

    A posting list's main label is its most frequent one. Postings with other labels are probes
    (`guests`), which are joined to the list's targets (`hosts`). `leads` is true if a posting's
    `reach` is at least its own node's size. This always holds for the smaller posting of a match,
    so the join is split into two sides, and postings without `leads` are never compared with each
    other:

    side 0   all probes are joined to the postings with `leads`
    side 1   probes with `leads` are joined to the main label's remaining postings
    """

    threshold: Fraction
    postings: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, threshold: Fraction) -> "OpenLists":
        """Build the posting lists. Nodes may share a `label` only if known to be connected."""
        postings = build_postings(nodes, threshold, "label")
        postings = postings.withColumn("leads", expr("reach >= n_shingles"))
        with_stats = salted_lookup_join(
            postings, _summarise_posting_lists(postings), "shingle", "node", "inner"
        )
        signatures = nodes.select("node", "n_unique", "parity")
        return cls(
            threshold,
            stored(with_stats.filter("reach >= smallest").join(signatures, "node")),
        )

    def candidates(self, max_targets: float = inf) -> DataFrame:
        """Return (node, other) pairs with enough matches, sampling targets beyond max_targets."""
        return (
            self._meetings(max_targets)
            .groupBy(
                greatest("a.node", "b.node").alias("node"),
                least("a.node", "b.node").alias("other"),
            )
            .agg(expr("count(*) >= min(least(a.matches, b.matches)) AS enough"))
            .filter("enough")
            .drop("enough")
        )

    def meetings_beyond(self, max_targets: int) -> float:
        """Estimate the matches per posting that are missed by sampling max_targets per list."""
        missed_matches = F.sum(1 / col("b.share") - 1)
        return (self._meetings(max_targets).agg(missed_matches).first()[0] or 0) / max(
            self.postings.count(), 1
        )

    def _meetings(self, max_targets: float) -> DataFrame:
        """Join probes `a` to targets `b`, sampling the fraction `share` of targets by node hash."""
        is_main = col("label") == col("main_label")
        side = col("side")
        n_probes = col("guests")[side]
        n_targets = col("hosts")[side]
        n_sampled = least(n_targets, lit(max_targets))
        uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2**53
        probes = (
            self.postings.filter(~is_main)
            .withColumn(
                "side", expr("explode(sequence(0, int(leads AND hosts[1] > 0)))")
            )
            .withColumns(
                {
                    "tile_row": _assign_tile(n_probes),
                    "tile_column": _explode_tiles(n_sampled),
                }
            )
        )
        targets = (
            self.postings.filter(col("leads") | is_main & expr("guests[1] > 0"))
            .withColumn("side", expr("int(NOT leads)"))
            .withColumn("share", try_divide(n_sampled, n_targets))
            .filter(uniform_hash < col("share"))
            .withColumns(
                {
                    "tile_row": _explode_tiles(n_probes),
                    "tile_column": _assign_tile(n_sampled),
                }
            )
        )
        join_keys = ["shingle", "side", "tile_row", "tile_column"]
        return (
            probes.alias("a")
            .join(targets.alias("b"), join_keys)
            .filter(
                "a.label != b.label AND a.n_shingles <= b.reach AND b.n_shingles <= a.reach"
            )
            .filter(
                "b.label = b.main_label OR NOT a.leads OR xxhash64(b.node) < xxhash64(a.node)"
            )
            .filter(self._parities_allow_link())
        )

    def _parities_allow_link(self) -> Column:
        """Build the bitmap filter predicate of Sandes, Teodoro and Melo (2017).

        Each unique shingle and each differing parity bit implies one shingle that is not shared.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        word_indices = range(PARITY_WORDS)
        hamming_distance = " + ".join(
            f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in word_indices
        )
        return expr(
            f"{numerator + denominator} * bigint(a.n_unique + b.n_unique + {hamming_distance})"
            f" <= {denominator - numerator} * (a.n_shingles + b.n_shingles)"
        )


def _summarise_posting_lists(postings: DataFrame) -> DataFrame:
    """Compute statistics for each posting list that can produce a match.

    Returns main_label, the probe (`guests`) and target (`hosts`) counts per side, and the minimum
    node size among postings with `leads` (`smallest`).
    """
    min_size = expr("min(n_shingles) FILTER (WHERE leads) AS smallest")
    return (
        postings.groupBy("shingle", "label")
        .agg(count("*").alias("size"), count_if("leads").alias("leaders"), min_size)
        .groupBy("shingle")
        .agg(
            F.max(struct("size", "label", "leaders")).alias("main"),
            F.sum("size").alias("size"),
            F.sum("leaders").alias("leaders"),
            F.min("smallest").alias("smallest"),
        )
        .filter("size > main.size AND leaders > 0")
        .selectExpr(
            "shingle",
            "main.label AS main_label",
            "array(size - main.size, leaders - main.leaders) AS guests",
            "array(leaders, main.size - main.leaders) AS hosts",
            "smallest",
        )
    )


def _assign_tile(size: Column) -> Column:
    return pmod(xxhash64("node"), ceil(size / TILE_ROWS))


def _explode_tiles(size: Column) -> Column:
    return explode(sequence(lit(0), ceil(size / TILE_ROWS) - 1))
