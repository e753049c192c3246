"""Near-duplicate detection using b-bit MinHash LSH, with exact verification on full shingle sets.

Two documents match if the Jaccard similarity of their shingle sets (see ``minhash``) meets a
threshold. Duplicate groups are the connected components of the match graph. Identical sets are
deduplicated first. Sets that share a band form a bucket, and buckets are never expanded into all
pairs, regardless of size:

1. Each member is compared with its bucket's centre, first by signature and then, if it is still a
   candidate, by exact similarity. This connects nearly every group.
2. Buckets that still span multiple components go through an exact prefix-filter join restricted to
   cross-component pairs, so a poor choice of centre cannot cause a missed match.

Null texts and texts without words match nothing. Every input row gets a result based on its text:
repeated rows are duplicates of each other, and a null ``doc_id`` sorts last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import row_key, select_texts
from skyledger.llm.minhash import (
    similarity_standard_error,
    estimated_similarity,
    shingle_set,
    minhash_sketch,
)
from skyledger.operators.components import with_component
from skyledger.operators.grouping import allow_skew_join, summarize
from skyledger.scratch import materialize, materialized

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold. The LSH bands are tuned for about 70% and above."""

    shingle_words: int = 5
    percent: int = 80

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        return overlap.cast("long") * 100 >= (size_a + size_b - overlap) * self.percent

    def plausible(self) -> Column:
        """Check whether the signatures of ``a`` and ``b`` qualify them as a candidate pair."""
        min_estimate = self.percent / 100 - _MARGIN * similarity_standard_error(
            self.percent / 100
        )
        return (
            estimated_similarity(F.col("a.signature"), F.col("b.signature"))
            >= min_estimate
        )

    def confirmed(self) -> Column:
        """Check whether the exact Jaccard similarity of ``a`` and ``b`` meets the threshold."""
        overlap = F.size(F.array_intersect("a.shingles", "b.shingles"))
        return self.reached(overlap, F.col("a.size"), F.col("b.size"))


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


@materialized
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    A group's ``component_id`` is its smallest ``doc_id``, and that document is marked as ``kept``.
    """
    keyed_docs = select_texts(docs, row_key().alias("row_key"))
    sketched_docs = keyed_docs.withColumn(
        "s", minhash_sketch("text", similarity.shingle_words)
    )
    sketches = materialize(
        sketched_docs.selectExpr(
            "doc_id", "row_key", "s.*", "monotonically_increasing_id() AS row"
        )
    )
    first_row_expr = "min(struct(row AS vertex, row_key, size, signature, bands))"
    sets = materialize(
        summarize(sketches.filter("size > 0"), ["set_key"], s=first_row_expr).select(
            "set_key", "s.*"
        )
    )
    doc_vertices = sketches.join(
        sets.select("set_key", "vertex"), "set_key", "left"
    ).selectExpr("doc_id", "row_key", "size", "coalesce(vertex, row) AS vertex")
    doc_components = materialize(
        doc_vertices.join(
            _find_components(sets, keyed_docs, similarity), "vertex", "left"
        ).withColumn("component", F.coalesce("component", "vertex"))
    )
    canonical_expr = "min(struct(doc_id IS NULL, doc_id, row_key))"
    canonical_docs = allow_skew_join(
        summarize(doc_components, ["component"], leader=canonical_expr)
    )
    return doc_components.join(canonical_docs, "component").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "row_key = leader.row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all input columns."""
    canonical_docs = near_duplicate_groups(docs, similarity).filter("kept")
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_docs, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _find_components(
    sets: DataFrame, keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``vertex`` that may have a match."""
    star_edges = _build_star_edges(sets)
    star_pairs = star_edges.selectExpr("vertex AS a", "centre AS b").distinct()
    candidate_pairs = materialize(
        _filter_pairs(
            similarity.plausible(), star_pairs, sets.select("vertex", "signature")
        )
    )
    # A two-member bucket is fully resolved by the comparison with its centre.
    candidate_vertices = candidate_pairs.selectExpr(
        "explode(array(a, b)) AS vertex"
    ).union(star_edges.filter("members > 2").select("vertex"))
    shingle_sets = materialize(
        sets.join(candidate_vertices.distinct(), "vertex")
        .join(keyed_docs, "row_key")
        .dropDuplicates(["row_key"])
        .withColumn("shingles", shingle_set("text", similarity.shingle_words))
        .select("vertex", "size", "signature", "shingles")
    )
    verified_edges = _filter_pairs(
        similarity.confirmed(), candidate_pairs, shingle_sets.drop("signature")
    )
    components = materialize(
        with_component(shingle_sets.select("vertex"), verified_edges)
    )
    labelled_edges = star_edges.join(components, "vertex")
    mixed_buckets = summarize(
        labelled_edges, ["bucket"], mixed="min(component) < max(component)"
    ).filter("mixed")
    unresolved = (
        labelled_edges.join(allow_skew_join(mixed_buckets), "bucket")
        .select("vertex", "component")
        .distinct()
    )
    cross_edges = _find_cross_component_edges(
        materialize(shingle_sets.join(unresolved, "vertex")), similarity
    )
    merged_components = with_component(components.toDF("member", "vertex"), cross_edges)
    return merged_components.selectExpr("member AS vertex", "component")


@materialized
def _build_star_edges(sets: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre`` with every other ``vertex`` in it, with the ``members`` count.

    The centre is the member with the largest total bucket size, which favours the original among
    edited copies.
    """
    bucket_entries = sets.selectExpr("vertex", "explode(bands) AS bucket")
    bucket_sizes = summarize(bucket_entries, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    members = materialize(bucket_entries.join(allow_skew_join(bucket_sizes), "bucket"))
    scored_members = members.withColumn(
        "company", F.sum("members").over(Window.partitionBy("vertex"))
    )
    centres = summarize(
        scored_members, ["bucket"], centre="max(struct(company, vertex)).vertex"
    )
    return members.join(allow_skew_join(centres), "bucket").filter("vertex != centre")


def _filter_pairs(
    condition: Column, pairs: DataFrame, vertex_attrs: DataFrame
) -> DataFrame:
    """Return the vertex pairs ``a`` and ``b`` whose joined attributes satisfy ``condition``."""
    pairs = pairs.toDF("vertex_a", "vertex_b")
    for side in "ab":
        side_attrs = vertex_attrs.selectExpr(
            f"vertex AS vertex_{side}", f"struct(*) AS {side}"
        )
        pairs = pairs.join(side_attrs, f"vertex_{side}")
    return pairs.filter(condition).selectExpr("vertex_a AS a", "vertex_b AS b")


def _find_cross_component_edges(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all component pairs ``a`` and ``b`` connected by a match, using a prefix-filter join.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by ``rest``, the
    number each has remaining at their first shared shingle. Each set is therefore indexed only by
    its rarest shingles, and a copy edited too heavily to match its group is not indexed by any of
    the original's shingles.
    """
    postings = sets.selectExpr(
        "vertex", "size", "component", "explode(shingles) AS shingle"
    )
    frequencies = summarize(
        postings,
        ["shingle"],
        sets="count(*)",
        crosses="min(component) < max(component)",
    )
    frequency_window = Window.partitionBy("vertex").orderBy(F.desc("sets"), "shingle")
    prefixes = materialize(
        postings.join(allow_skew_join(frequencies.filter("crosses")), "shingle")
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(similarity.reached(F.col("rest"), F.col("size"), F.col("rest")))
    )
    component_stats = summarize(
        prefixes, ["shingle", "component"], sets="count(*)", size="min(size)"
    )
    shingle_stats = summarize(
        component_stats,
        ["shingle"],
        smallest="min(size)",
        main="max(struct(sets, component)).component",
        groups="count(*)",
    )
    prefix_index = materialize(
        prefixes.join(allow_skew_join(shingle_stats.filter("groups > 1")), "shingle")
        .filter(similarity.reached(F.col("rest"), F.col("size"), F.col("smallest")))
        .selectExpr("shingle", "vertex", "rest", "component != main AS outsider")
    )
    minority_postings = prefix_index.filter("outsider")
    candidate_postings = prefix_index.join(minority_postings, "shingle", "left_semi")
    a = minority_postings.join(sets, "vertex").selectExpr("shingle", "struct(*) AS a")
    b = candidate_postings.join(sets, "vertex").selectExpr("shingle", "struct(*) AS b")
    is_candidate = (
        F.expr("NOT b.outsider OR a.component < b.component")
        & similarity.reached(
            F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
        )
        & similarity.plausible()
    )
    matches = a.join(b, "shingle").filter(F.when(is_candidate, similarity.confirmed()))
    return matches.selectExpr("a.component AS a", "b.component AS b").distinct()
