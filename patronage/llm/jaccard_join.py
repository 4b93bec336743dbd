"""Exact Jaccard similarity self-join on word shingles using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that meet the threshold share at least
``m`` shingles in prefixes that are ``m - 1`` longer than the standard prefix (Wang, Li and Feng,
"Can We Beat the Prefix Filtering?", 2012). Each set uses the ``m`` with the lowest estimated cost:
a longer prefix produces more postings, but prunes candidates that only share a phrase.

Identical sets are deduplicated before the join. Shingles are compared by 64-bit fingerprints.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar
from patronage.llm import documents as docs
from patronage.llm import ragged, tasks
from patronage.llm.components import connected_components
from patronage.llm.corpus_counts import CorpusCounts
from patronage.llm.words import Words, hash_ngrams, mix64

_MAX_MATCHES = 8
# Approximate cost of verifying one candidate shingle, relative to processing one prefix match.
_VERIFY_COST = 0.1
_ANCHORS_TRIED = 3
# Tile side length for the self-join of a posting list. Tiling spreads the work across tasks.
_TILE = 1024
# Initial number of members that an unconnected set is compared with in each long posting list,
# and the growth factor per round.
_FIRST_PARTNERS, _MORE_PARTNERS = 128, 8
# Each shingle toggles one signature bit, so the Hamming distance between two signatures is a lower
# bound on the size of the sets' symmetric difference.
_SIGNATURE_WORDS = 8
_SET_COLUMNS = ("shared", "signature", "prefix", "matches")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width and minimum Jaccard similarity for two texts to be near duplicates.

    A shingle is ``width`` consecutive words, split on ASCII whitespace and ASCII-lowercased. A text
    with fewer words forms one shingle. Null texts and texts without words have no shingles and
    never match.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so ties compare exactly and count as matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for
    each row. Matches are transitive. ``is_first`` flags the group's representative, and
    ``text_key`` distinguishes texts that share an id. Rows with a null id are matched normally, and
    a group that contains only such rows has a null ``component_id``.

    Pairs already known to be connected are never generated. Each set is compared first with a few
    anchor sets, then with growing samples of any long posting lists, and the full prefix join runs
    only between the remaining components. The cost of a large near-duplicate group is therefore
    linear in its size, and no edge between groups is missed.
    """
    join = _PrefixJoin(documents, similarity)
    components = connected_components(join.verified(join.anchor_candidates()))
    max_comparisons = _FIRST_PARTNERS
    is_complete = False
    while not is_complete:
        pairs, is_complete = join.candidates(components, max_comparisons)
        edges = join.verified(pairs).select("a", "b")
        components = connected_components(components.toDF("a", "b").union(edges))
        max_comparisons *= _MORE_PARTNERS

    sets = _with_component(join.sets.select("node", "fingerprint", "first"), components)
    representatives = tasks.with_group_aggregates(
        sets, "component", "node", leader="min(first)"
    )
    doc_columns = "doc_id", "text_key", "n_shingles"
    candidate_docs = join.rows.filter("fingerprint IS NOT NULL")
    grouped = tasks.salted_join(
        candidate_docs, representatives, "fingerprint", "doc_id"
    )
    singletons = join.rows.filter("fingerprint IS NULL")
    is_first_expr = "doc_id <=> leader.doc_id AND text_key = leader.text_key"
    return grouped.select(
        *doc_columns,
        *aliased_columns(component_id="leader.doc_id", is_first=is_first_expr),
    ).union(
        singletons.select(
            *doc_columns, *aliased_columns(component_id="doc_id", is_first="true")
        )
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``set_a``, ``set_b`` and ``jaccard``. The second has ``doc_id`` and
    ``set_id`` for the rows that could have a match. The pair count is quadratic in the size of a
    near-duplicate group, so prefer ``near_duplicate_groups`` when only the groups are needed.
    """
    join = _PrefixJoin(documents, similarity)
    pairs = join.verified(join.candidates()[0]).select("set_a", "set_b", "jaccard")
    candidate_docs = join.rows.filter("fingerprint IS NOT NULL")
    return pairs, candidate_docs.select(
        "doc_id", *aliased_columns(set_id="fingerprint")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id per group. Rows with the same id and text count as one."""
    groups = near_duplicate_groups(documents, similarity)
    duplicate_keys = tasks.checkpoint(
        groups.filter("NOT is_first").select(docs.row_key()).distinct()
    )
    rows = docs.select_id_and_text(
        documents, docs.text_key(), docs.pack_other_columns(documents)
    )
    distinct_rows = rows.select(docs.row_key(), "text", "others").dropDuplicates(
        ["row_key"]
    )
    return docs.restore_columns(
        distinct_rows.join(duplicate_keys, "row_key", "left_anti"), documents
    )


class _PrefixJoin:
    """A prefix-filter join over checkpointed ``rows``, their distinct ``sets`` and ``postings``."""

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self.part, self.whole = similarity.ratio
        frequencies = CorpusCounts(
            docs.select_id_and_text(documents, docs.text_key()),
            partial(_ShingleSets, width=similarity.width),
        )
        self.rows = tasks.checkpoint(
            frequencies.map_blocks(
                partial(_order_shingles_by_frequency, similarity=similarity),
                "doc_id long, text_key long, n_shingles long, fingerprint binary, "
                "shared array<long>, signature array<long>, prefix int, matches int",
            )
        )
        set_aggs = {name: f"any_value({name})" for name in _SET_COLUMNS}
        first_doc_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, text_key))"
        self.sets = tasks.checkpoint(
            self.rows.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                *aliased_columns(
                    size="max(n_shingles)", first=first_doc_expr, **set_aggs
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.postings = tasks.checkpoint(self._postings())

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per prefix shingle that another set could match.

        ``reach`` is the positional filter bound: the largest set size that the shingles remaining
        from this position can still match. The set with the most slack is the ``anchor`` of the
        shingle's posting list.
        """
        prefixes = self.sets.withColumn("n_shared", F.size("shared")).selectExpr(
            "*", "posexplode(slice(shared, 1, prefix)) AS (place, shingle)"
        )
        max_overlap = "bigint(least(n_shared - place + matches - 1, n_shared))"
        max_match_size = (
            f"{max_overlap} * {self.part + self.whole} DIV {self.part} - size"
        )
        postings = prefixes.select(
            "shingle", "node", "size", "matches", *aliased_columns(reach=max_match_size)
        )
        slack = "reach - size + pmod(xxhash64(node), 1000003) / 1000003"
        postings_with_stats = tasks.with_group_aggregates(
            postings,
            "shingle",
            "node",
            having="members > 1",
            members="count(*)",
            smallest="min(size)",
            anchor=f"max_by(node, {slack})",
            anchor_matches=f"max_by(matches, {slack})",
            anchor_spare=f"max({slack})",
        )
        return postings_with_stats.filter("reach >= smallest").drop(
            "members", "smallest"
        )

    def anchor_candidates(self) -> DataFrame:
        """Pair each set with the highest-slack anchors that have enough prefix matches with it."""
        slack_window = Window.partitionBy("node").orderBy(F.desc("spare"), "anchor")
        required_matches = "min(least(matches, anchor_matches))"
        return (
            self.postings.filter("node <> anchor")
            .repartition("node")
            .groupBy("node", "anchor")
            .agg(
                *aliased_columns(
                    spare="max(anchor_spare)", enough=f"count(*) >= {required_matches}"
                )
            )
            .filter("enough")
            .withColumn("choice", F.row_number().over(slack_window))
            .filter(f"choice <= {_ANCHORS_TRIED}")
            .select(*aliased_columns(a="node", b="anchor"))
        )

    def candidates(
        self, components: DataFrame | None = None, max_comparisons: int | None = None
    ) -> tuple[DataFrame, bool]:
        """Return candidate pairs across ``components``, and whether the result is exhaustive.

        A candidate pair must have enough prefix matches. Only sets outside a posting list's largest
        component need to probe that list. If that still averages more than ``max_comparisons`` per
        posting, each set is compared with a sample of roughly that many members of the list.
        """
        postings, list_stats = self._mixed_lists(components)
        avg_comparisons = scalar(
            list_stats, "nvl(sum(double(outsiders) * members) / sum(members), 0)"
        )
        if is_complete := max_comparisons is None or avg_comparisons <= max_comparisons:
            row_tiles, column_tiles = (
                f"int(ceil({count} / {_TILE}))" for count in ("outsiders", "members")
            )
            hash_template = "pmod(hash(node), {}) AS {}"
            explode_template = "explode(sequence(0, {} - 1)) AS {}"
            probe_keys = hash_template.format(
                row_tiles, "row"
            ), explode_template.format(column_tiles, "column")
            index_keys = explode_template.format(
                row_tiles, "row"
            ), hash_template.format(column_tiles, "column")
        else:
            # With power-of-two bucket counts, sets that share a bucket in one posting list also
            # share one in all shorter lists.
            num_buckets = (
                f"shiftleft(1L, int(log2(greatest(members / {max_comparisons}, 1))))"
            )
            probe_keys = index_keys = (
                "0 AS row",
                f"pmod(xxhash64(node, {max_comparisons}), {num_buckets}) AS column",
            )

        hamming_distance = " + ".join(
            f"bit_count(x.signature[{i}] ^ y.signature[{i}])"
            for i in range(_SIGNATURE_WORDS)
        )
        max_overlap = f"(x.n_shared + y.n_shared - ({hamming_distance})) DIV 2"
        probe_side = (
            postings.filter("component <> main").selectExpr("*", *probe_keys).alias("x")
        )
        index_side = postings.selectExpr("*", *index_keys).alias("y")
        pairs = (
            probe_side.join(index_side.hint("merge"), ["shingle", "row", "column"])
            .filter(
                "x.component <> y.component AND (y.component = y.main OR x.node < y.node)"
            )
            .filter("x.size <= y.reach AND y.size <= x.reach")
            .filter(self._suffices(max_overlap, "x.size + y.size"))
            .groupBy(
                *aliased_columns(
                    a="least(x.node, y.node)", b="greatest(x.node, y.node)"
                )
            )
            .agg(
                *aliased_columns(enough="count(*) >= min(least(x.matches, y.matches))")
            )
        )
        return pairs.filter("enough").select("a", "b"), is_complete

    def _mixed_lists(self, components: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the postings and size statistics of lists that span multiple components."""
        sets = self.sets.select(
            "node", "signature", *aliased_columns(n_shared="size(shared)")
        )
        if components is None:
            sets = sets.withColumn("component", F.col("node"))
        else:
            sets = _with_component(sets, components)
        postings = self.postings.select("shingle", "node", "size", "reach", "matches")
        postings = tasks.checkpoint(postings.join(sets.hint("merge"), "node"))
        list_aggs = aliased_columns(
            main="max_by(component, n + pmod(xxhash64(component), 1000003) / 1000003)",
            members="sum(n)",
            outsiders="sum(n) - max(n)",
        )
        component_counts = postings.groupBy("shingle", "component").agg(
            *aliased_columns(n="count(*)")
        )
        list_stats = tasks.checkpoint(
            component_counts.groupBy("shingle").agg(*list_aggs).filter("outsiders > 0")
        )
        return (
            tasks.checkpoint(
                tasks.salted_join(postings, list_stats, "shingle", "node")
            ),
            list_stats,
        )

    def _suffices(self, overlap: str, sizes: str) -> str:
        """Build the SQL threshold predicate from two sets' overlap and the sum of their sizes."""
        return f"{self.part + self.whole}L * ({overlap}) >= {self.part} * ({sizes})"

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``jaccard`` similarity."""
        pairs = candidates = tasks.checkpoint(candidates)
        for side in "ab":
            aliases = {side: "node", f"set_{side}": "fingerprint"}
            aliases |= {f"size_{side}": "size", f"shared_{side}": "shared"}
            sets = self.sets.select(*aliased_columns(**aliases))
            candidates = tasks.salted_join(
                candidates, sets, side, "a, b", counted=pairs
            )
        overlap = "size(array_intersect(shared_a, shared_b))"
        verified_pairs = candidates.filter(self._suffices(overlap, "size_a + size_b"))
        return verified_pairs.withColumn(
            "jaccard", F.expr(f"{overlap} / (size_a + size_b - {overlap})")
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.hint("merge"), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


class _ShingleSets:
    """The shingle sets of a block. Set ``t`` is ``keys[members[bounds[t]:bounds[t + 1]]]``."""

    def __init__(self, block: pa.RecordBatch, width: int):
        self.block = block
        words = Words.of(block["text"], lower=True)
        windows, doc_indices = words.windows(width)
        shingles = [hash_ngrams(words.hashes, width)[windows]]
        doc_indices = [doc_indices]
        for n_words in range(1, width):
            short_docs = np.flatnonzero(words.counts == n_words)
            word_hashes = words.hashes[
                ragged.concat_ranges(words.bounds[short_docs], words.counts[short_docs])
            ]
            shingles.append(mix64(hash_ngrams(word_hashes, n_words)[::n_words]))
            doc_indices.append(short_docs)
        self.keys, key_indices = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        pairs = np.sort(np.concatenate(doc_indices) << 32 | key_indices)
        pairs = pairs[ragged.find_runs(pairs)[0]]
        self.members = pairs & 0xFFFFFFFF
        self.bounds = np.searchsorted(pairs, np.arange(block.num_rows + 1) << 32)
        self.counts = np.bincount(self.members)


def _order_shingles_by_frequency(
    sets: _ShingleSets, totals: np.ndarray, similarity: SimilarityConfig
) -> tasks.Columns:
    """Sort each document's shared shingles by ascending frequency and compute its prefix length.

    Shingles unique to one document would sort first and match nothing, so they are only counted. If
    they fill the prefix, the document cannot have a match and its fingerprint is null.
    """
    numerator, denominator = similarity.ratio
    sizes = np.diff(sets.bounds)
    min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
    other_doc_counts = totals[sets.members] - 1
    columns = {name: [None] * len(sizes) for name in ("fingerprint", *_SET_COLUMNS)}
    for doc_idx in np.flatnonzero(
        ragged.segment_sums(other_doc_counts > 0, sets.bounds) >= min_overlap
    ):
        doc_slice = slice(sets.bounds[doc_idx], sets.bounds[doc_idx + 1])
        shingles = sets.keys[sets.members[doc_slice]]
        frequencies = other_doc_counts[doc_slice]
        order = np.argsort(frequencies, kind="stable")[
            np.count_nonzero(frequencies == 0) :
        ]
        matches = choose_min_prefix_matches(frequencies[order], min_overlap[doc_idx])
        columns["fingerprint"][doc_idx] = xxhash.xxh3_128_digest(shingles)
        columns["shared"][doc_idx] = shared = shingles[order].view(np.int64)
        bit_flips = np.bincount(
            shared % (64 * _SIGNATURE_WORDS), minlength=64 * _SIGNATURE_WORDS
        )
        columns["signature"][doc_idx] = np.packbits(bit_flips % 2).view(np.int64)
        columns["prefix"][doc_idx] = len(order) - min_overlap[doc_idx] + matches
        columns["matches"][doc_idx] = matches
    return docs.chunk_to_columns(sets.block) | {"n_shingles": sizes} | columns


def choose_min_prefix_matches(other_doc_counts: np.ndarray, min_overlap: int) -> int:
    """Return the required number of prefix matches that minimizes a set's estimated cost.

    ``other_doc_counts`` is the number of other documents containing each shingle, in ascending
    order. Filtering costs one step per such document for each prefix shingle. Shingles of similar
    frequency are assumed to form one passage, and documents containing it remain candidates only
    if the prefix includes at least the required number of its shingles.
    """
    matches = np.arange(1, min(_MAX_MATCHES, min_overlap) + 1)
    prefix_lengths = len(other_doc_counts) - min_overlap + matches
    run_starts, run_lengths = ragged.find_runs(np.frexp(other_doc_counts)[1])
    n_in_prefix = np.minimum(run_lengths, prefix_lengths[:, None] - run_starts)
    n_candidates = (n_in_prefix >= matches[:, None]) @ other_doc_counts[run_starts]
    costs = (
        np.cumsum(other_doc_counts)[prefix_lengths - 1]
        + _VERIFY_COST * len(other_doc_counts) * n_candidates
    )
    return int(matches[costs.argmin()])
