"""An exact self-join of texts by the Jaccard similarity of their word shingles.

Two sets of sizes ``x`` and ``y`` reach similarity ``t`` only if they share at least
``t / (1 + t) * (x + y)`` shingles. With shingles globally ordered by ascending frequency, one of
those must lie in a short prefix of each set (Xiao et al., 2008). Sets are therefore joined on their
prefixes, pairs that cannot reach the overlap are pruned, and each remaining pair is verified once.
There are no false negatives, barring 64-bit hash collisions.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.components import with_component_minimum
from airledger.llm.shingles import shingle_set
from airledger.llm.tasks import store, materialize_with_count, materialize_for_join
from airledger.llm.word_table import ROW_KEY, select_keyed_texts
from airledger.operators.graph import connected_components
from airledger.operators.skew import lookup

# Number of hash buckets over which the suffix filter compares shingle counts.
SUFFIX_CLASSES = 16
# Sets sharing a prefix shingle are split into tiles of about this size, joined in separate tasks.
SETS_PER_TILE = 1000
# How much of each set to scan for shingles unique to it, as a multiple of the prefix length.
_SEARCHED_PREFIXES = 2.5


class JaccardJoin:
    """Links the rows of ``docs`` (``doc_id``, ``text``) whose similarity is at least ``threshold``.

    Texts of any length are shingled with ``shingle_set``. All rows with the same set, including
    duplicate rows, are linked and collapsed into one ``node`` for the join. Null texts and texts
    without words never match. A row with a null id matches normally, but never supplies its group's
    id. Rows sharing an id are treated separately; ties for first in a group are broken by text
    hash. Extra columns are ignored, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, at most 1"
            )
        self._docs = docs
        self._texts = select_keyed_texts(docs)
        self._words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (group minimum id)."""
        return self._grouped_rows().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        )

    def keep_one_of_each_group(self) -> DataFrame:
        """Deduplicate ``docs``, keeping one unmodified row with the minimum id per group."""
        is_first = F.col("first").eqNullSafe(_dedup_sort_key())
        duplicates = materialize_for_join(
            self._grouped_rows()
            .groupBy(*ROW_KEY, is_first.alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
        docs = self._docs
        join_cond = [
            docs.doc_id.eqNullSafe(duplicates.doc_id),
            F.xxhash64(docs.text) == duplicates.version,
        ]
        exact_duplicates = docs.join(duplicates.filter("stays"), join_cond, "left_semi")
        return docs.join(duplicates, join_cond, "left_anti").union(
            exact_duplicates.dropDuplicates(["doc_id", "text"])
        )

    def members(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``node`` of its shingle set (null for an empty set)."""
        nodes = self._nodes.select("key", "node")
        return lookup(self._rows, nodes, ["key"]).select("doc_id", "node")

    def links(self) -> DataFrame:
        """Return each linked pair of nodes once, as ``src``, ``dst`` and ``similarity``.

        Unlike ``groups``, this is quadratic in the size of a near-duplicate group.
        """
        singletons = self._prefixes.withColumn("component", F.col("node"))
        return self._verified(store(self._pairs_between_components(singletons)))

    @cached_property
    def _rows(self) -> DataFrame:
        fingerprinted = self._texts.withColumn(
            "set", shingle_set("text", self._words, listed=0)
        )
        return store(fingerprinted.select(*ROW_KEY, "set.key", "set.size"))

    @cached_property
    def _nodes(self) -> DataFrame:
        """The distinct shingle sets, each with its representative row (``first``)."""
        grouped = self._rows.filter(F.col("size") > 0).groupBy("key", "size")
        representatives = grouped.agg(F.min(_dedup_sort_key()).alias("first"))
        return store(
            representatives.withColumn("node", F.monotonically_increasing_id())
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The ``shingles`` of nodes whose prefix may contain a shingle shared with another node.

        Shingles unique to one set sort first. Most sets have enough of them to fill their prefix
        and so cannot match. Counting shingles across all texts in just part of the hash range is
        enough to prune those sets. Only the remaining sets are loaded in full.
        """
        scan_fraction = float(_SEARCHED_PREFIXES * (1 - self._threshold))
        # With a plain explode, Spark would recompute every set to check that it is non-empty.
        unique_counts = store(
            self._texts.select(
                shingle_set("text", self._words, scan_fraction).alias("set")
            )
            .select("set.key.high", F.explode_outer("set.shingles").alias("shingle"))
            .filter(F.col("shingle").isNotNull())
            .groupBy("shingle")
            .agg(F.min("high").alias("high"), F.max("high").alias("other"))
            .filter(F.col("high") == F.col("other"))
            .groupBy("high")
            .agg(F.count("*").alias("alone"))
        )
        max_overlap = F.col("size") - F.coalesce("alone", F.lit(0))
        candidate_nodes = materialize_for_join(
            self._nodes.join(unique_counts, F.col("key.high") == F.col("high"), "left")
            .filter(self._reaches(max_overlap, F.col("size")))
            .select("node", "size", "first")
        )
        join_cond = [F.col(key).eqNullSafe(F.col(f"first.{key}")) for key in ROW_KEY]
        texts = self._texts.join(candidate_nodes, join_cond).dropDuplicates(["node"])
        shingles = shingle_set("text", self._words)["shingles"]
        return store(texts.select("node", "size", shingles.alias("shingles")))

    @cached_property
    def _prefixes(self) -> DataFrame:
        """One row for each shared ``shingle`` in a node's prefix.

        ``rest`` is the suffix length, including this shingle, and ``classes`` its counts per hash
        bucket. ``indexed`` marks the shorter prefix that suffices for matching all larger sets.
        """
        occurrences = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = store(
            occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        desc_window = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        suffix_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bucket = F.pmod("shingle", F.lit(SUFFIX_CLASSES))
        bucket_counts = [
            F.count_if(bucket == i).over(suffix_window) for i in range(SUFFIX_CLASSES)
        ]
        suffix_size, size = F.col("rest"), F.col("size")
        return store(
            lookup(occurrences, shared_shingles, ["shingle"], "inner")
            .select(
                "shingle",
                "node",
                "size",
                F.count("*").over(suffix_window).alias("rest"),
                F.array(*bucket_counts).cast("array<int>").alias("classes"),
            )
            .filter(self._reaches(suffix_size, size))
            .withColumn("indexed", self._reaches(suffix_size, 2 * size - suffix_size))
        )

    @cached_property
    def _components(self) -> DataFrame:
        """The ``component`` of every linked ``node``, computed without an all-pairs comparison.

        Each set is first compared with one pivot per prefix shingle, which connects a group of near
        duplicates in linear time. Candidate pairs still in different components are verified next.
        """
        pivot_pairs = store(self._pairs_with_pivots())
        links = store(self._verified(pivot_pairs))
        components = connected_components(links)
        prefixes = lookup(self._prefixes, materialize_for_join(components), ["node"])
        prefixes = prefixes.withColumn("component", F.coalesce("component", "node"))
        remaining_pairs, count = materialize_with_count(
            self._pairs_between_components(prefixes).join(
                pivot_pairs, ["src", "dst"], "left_anti"
            )
        )
        if count:
            new_links, count = materialize_with_count(self._verified(remaining_pairs))
        return connected_components(links.union(new_links)) if count else components

    def _grouped_rows(self) -> DataFrame:
        """Return ``_rows`` with the representative row of each group in ``first``."""
        representatives = with_component_minimum(
            self._nodes, self._components, "first"
        ).select("key", "first")
        rows = lookup(self._rows, store(representatives), ["key"])
        return rows.withColumn("first", F.coalesce("first", _dedup_sort_key()))

    def _pairs_with_pivots(self) -> DataFrame:
        """Return candidate pairs between each set and the pivots of its prefix shingles.

        A shingle's pivot is the set where it occurs earliest, as that has the fewest rare shingles.
        """
        position = F.struct(F.col("size") - F.col("rest"), "node")
        pivots = store(
            self._prefixes.filter("indexed")
            .groupBy("shingle")
            .agg(F.min_by(_index_entry(), position).alias("right"))
        )
        probes = self._prefixes.select("shingle", _index_entry().alias("left"))
        return self._candidates(lookup(probes, pivots, ["shingle"], "inner"))

    def _pairs_between_components(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes are in different components.

        Each shingle's indexed sets are hash-partitioned into tiles. Its largest (``main``)
        component gets dedicated tiles, which probes from that same component can skip.
        """
        n_sets = F.col("sets")
        component = F.col("component")
        tile_layouts = store(
            prefixes.groupBy("shingle", "component")
            .agg(F.count_if("indexed").alias("sets"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("components"),
                F.max_by("component", "sets").alias("main"),
                _tile_count(F.max(n_sets)).alias("main_tiles"),
                _tile_count(F.sum(n_sets) - F.max(n_sets)).alias("other_tiles"),
            )
            .filter((F.col("components") > 1) & (F.col("main_tiles") > 0))
        )
        entries = store(lookup(prefixes, tile_layouts, ["shingle"], "inner"))
        in_main = component == F.col("main")
        n_main = F.col("main_tiles")
        n_other = F.col("other_tiles")
        salt = F.pmod(F.hash("node"), F.when(in_main, n_main).otherwise(n_other))
        tile = salt + F.when(in_main, n_other).otherwise(0)
        probe_slots = F.array_repeat(
            F.lit(True), n_other + F.when(in_main, 0).otherwise(n_main)
        )
        entry = _index_entry().withField("component", component)
        index = entries.filter("indexed").select(
            "shingle", tile.alias("tile"), entry.alias("right")
        )
        probe_tiles = F.posexplode(probe_slots).alias("tile", "visited")
        probes = entries.select("shingle", probe_tiles, entry.alias("left"))
        pairs = probes.join(index, ["shingle", "tile"])
        return self._candidates(
            pairs.filter("left.component != right.component").filter(
                "(right.size, right.node) < (left.size, left.node)"
            )
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct node pairs that pass the length, positional and suffix filters.

        Each filter bounds the overlap, assuming the joined shingle is the first the two sets share.
        """
        left, right = F.col("left"), F.col("right")
        length_bound = F.least(left["size"], right["size"])
        position_bound = F.least(left["rest"], right["rest"])
        suffix_bound = sum(
            F.least(left["classes"][bucket], right["classes"][bucket])
            for bucket in range(SUFFIX_CLASSES)
        )
        for overlap in (length_bound, position_bound, suffix_bound):
            pairs = pairs.filter(
                self._reaches(overlap, left["size"] + right["size"] - overlap)
            )
        nodes = left["node"], right["node"]
        endpoints = F.least(*nodes).alias("src"), F.greatest(*nodes).alias("dst")
        return pairs.filter(left["node"] != right["node"]).select(*endpoints).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for endpoint in ("src", "dst"):
            sets = self._sets.select("node", "shingles").toDF(
                endpoint, f"{endpoint}_set"
            )
            pairs = lookup(pairs, sets, [endpoint], "inner")
        overlap = F.size(F.array_intersect("src_set", "dst_set"))
        union_size = F.size("src_set") + F.size("dst_set") - F.col("overlap")
        # Explode a single-element array so the filter does not recompute the intersection.
        return (
            pairs.withColumn("overlap", F.explode(F.array(overlap)))
            .filter(self._reaches(F.col("overlap"), union_size))
            .select("src", "dst", (F.col("overlap") / union_size).alias("similarity"))
        )

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        """Check whether ``overlap / union_size`` meets the threshold, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("long") * denominator >= union_size.cast("long") * numerator


def _dedup_sort_key() -> Column:
    """Return the sort key for rows within a group: id (nulls last), then text hash."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), *ROW_KEY)


def _index_entry() -> Column:
    return F.struct("node", "size", "rest", "classes")


def _tile_count(n_sets: Column) -> Column:
    return F.ceil(n_sets / SETS_PER_TILE).cast("int")
