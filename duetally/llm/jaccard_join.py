"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node. Nodes are indexed by the shingles in
their adaptive prefixes. Pairs with the required prefix overlap become candidates, which are then
verified against their texts.

Clustering needs no edge between nodes that are already connected, and a cluster of n near
duplicates has about n * n / 2 edges. Each node is therefore first compared with the most
representative node in its posting lists. While large posting lists remain, their nodes are compared
with increasingly large random samples. Finally, all candidate pairs still in different components
are verified, so this ordering saves work without losing any connection.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from duetally.errors import SpecError
from duetally.llm.batches import SLICE_BYTES, slice_by_bytes
from duetally.llm.candidates import OpenLists, anchor_candidates
from duetally.llm.documents import stored, filter_kept_documents
from duetally.llm.prefixes import profiles
from duetally.llm.shingles import compute_overlap_sizes
from duetally.operators.components import connected_components
from duetally.operators.dedupe import first_per_key
from duetally.operators.joins import salted_lookup_join

# Sampling continues while the average number of comparisons per posting would exceed this.
CROWDED_MEETINGS = 8

# Factor by which the number of nodes sampled per posting list grows in each round.
SWEEP_GROWTH = 4


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and row_key for each row.

    A document's shingle set is its distinct n-grams of `width` words, after lower-casing A-Z; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    `threshold`, and component_id is the smallest doc_id in the connected component.

    Texts that are null or have no words never match. Rows with a null doc_id never match and get a
    null component_id. Duplicate rows get the same result, texts are never truncated, other columns
    are ignored, and empty input gives empty output.
    """
    join = _SelfJoin.of(docs, threshold, width)
    components = join.labelled(connected_components(join.spanning_links()))
    return join.members(components.select("set_digest", "label")).select(
        "doc_id",
        "n_shingles",
        coalesce("label", "doc_id").alias("component_id"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, threshold, width)
    return filter_kept_documents(
        docs, groups.selectExpr("row_key", "doc_id <=> component_id AS kept")
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs have left_id < right_id, intersection and union. The mapping gives each doc_id its
    class_id, the smallest doc_id with the same set, which identifies that set in the pairs. Edge
    cases are handled as in find_near_duplicate_groups. Prefer that function if the data may contain
    large clusters of near duplicates.
    """
    join = _SelfJoin.of(docs, threshold, width)
    posting_lists = OpenLists.of(
        join.nodes.withColumn("label", col("node")), join.threshold
    )
    pairs = join.verified(posting_lists.candidates()).selectExpr(
        "other AS left_id", "node AS right_id", "intersection", "union"
    )
    members = join.members(join.nodes.select("set_digest", "node"))
    return pairs, members.select("doc_id", coalesce("node", "doc_id").alias("class_id"))


@dataclass(frozen=True)
class _SelfJoin:
    """Materialised profiles of all rows, and one node per distinct set that could have a match."""

    threshold: Fraction
    width: int
    rows: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, threshold: float, width: int) -> "_SelfJoin":
        if not 0 < threshold <= 1 or width < 1:
            raise SpecError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator()
        rows = stored(profiles(docs, exact_threshold, width))
        matchable = rows.filter("set_digest IS NOT NULL").withColumnRenamed(
            "doc_id", "node"
        )
        nodes = first_per_key(matchable, ["set_digest"], ["node", "row_key"]).drop(
            "row_key"
        )
        return cls(exact_threshold, width, rows, stored(nodes))

    def spanning_links(self) -> DataFrame:
        """Return enough (node, other) edges to span every component of the similarity graph."""

        def find_edges(candidates: DataFrame) -> DataFrame:
            return stored(self.verified(candidates).select("node", "other"))

        edges = find_edges(anchor_candidates(self.nodes, self.threshold))
        posting_lists = OpenLists.of(self.labelled(edges), self.threshold)
        sample_size = SWEEP_GROWTH
        while posting_lists.meetings_beyond(sample_size) > CROWDED_MEETINGS:
            edges = connected_components(
                edges.union(find_edges(posting_lists.candidates(sample_size)))
            )
            posting_lists = OpenLists.of(self.labelled(edges), self.threshold)
            sample_size = sample_size * SWEEP_GROWTH
        return find_edges(posting_lists.candidates()).union(edges)

    def labelled(self, links: DataFrame) -> DataFrame:
        """Add each node's `label`: the target of its single edge, or its own id if it has none."""
        joined = self.nodes.join(links.toDF("node", "label"), "node", "left")
        return joined.withColumn("label", coalesce("label", "node"))

    def members(self, lookup: DataFrame) -> DataFrame:
        """Left join all rows to `lookup` on set_digest."""
        rows = self.rows.select("row_key", "doc_id", "n_shingles", "set_digest")
        joined = salted_lookup_join(
            rows.filter("set_digest IS NOT NULL"), lookup, "set_digest", "doc_id"
        )
        return joined.unionByName(
            rows.filter("set_digest IS NULL"), allowMissingColumns=True
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with intersection and union sizes."""
        width = self.width

        def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(left, SLICE_BYTES // 2)
            sizes = np.hstack(
                [
                    compute_overlap_sizes(left[chunk], right[chunk], width)
                    for chunk in chunks
                ]
            )
            return pa.StructArray.from_arrays(list(sizes), ["intersection", "union"])

        texts = self.nodes.select("node", "text")
        pairs = salted_lookup_join(stored(candidates), texts, "node", "other")
        pairs = salted_lookup_join(
            pairs, texts.toDF("other", "other_text"), "other", "node"
        )
        overlap_udf = arrow_udf(
            compute_overlap, "intersection long, union long"
        ).asNondeterministic()
        return (
            pairs.select(
                "node", "other", overlap_udf("text", "other_text").alias("sizes")
            )
            .select("node", "other", "sizes.*")
            .filter(
                col("intersection") * self.threshold.denominator
                >= col("union") * self.threshold.numerator
            )
        )
