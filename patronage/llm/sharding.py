"""Partition documents into size-balanced shards, keeping linked documents together.

Implements multilevel balanced label propagation (Ugander and Backstrom, 2013). The graph is first
coarsened: nodes adopt the label of a high-degree neighbour, and each label is contracted into one
node so that a cluster moves as a unit. From the coarsest level down, nodes are assigned to shards
with spare capacity and then refined in sweeps: a join counts each node's links per shard, each node
proposes a move to the shard it has the most links to, and quotas approve the moves with the largest
edge-cut reduction per byte, subject to shard capacity. Unlinked documents fill the remaining space.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import log
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import scalar, create_literal_table
from patronage.functions.sequences import with_running_total
from patronage.llm import documents as docs
from patronage.llm import tasks

# Documents are assigned and moved in hash buckets ("lots"); only bucket totals are collected.
_LOTS_PER_SHARD, _MAX_LOTS = 512, 1 << 20
# Balancing requires at least 64 hash buckets per shard.
MAX_SHARDS = _MAX_LOTS // 64
_MOVING_LOTS = 2048
# Each sweep considers at most this many moves, highest gain first. The rest are proposed again in
# the next sweep.
_MOVES_PER_SWEEP = 1 << 18
_MOVE = ["shard", "target", "merit", "lot"]
_MEASURES = {
    "size": "nvl(octet_length(text), 0) + 1L",
    "text_crc32": "crc32(nvl(text, ''))",
}


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards and the allowed relative deviation (``slack``) from the mean size.

    The graph is coarsened up to ``levels`` times. Each level is refined until no node can move; if
    it does not converge within ``sweeps`` iterations, a warning reports the bytes in pending moves.
    """

    shards: int = 8
    slack: float = 0.02
    levels: int = 2
    sweeps: int = 40

    def __post_init__(self):
        if not 1 <= self.shards <= MAX_SHARDS or self.slack < 0:
            raise ValueError(
                f"there are 1 to {MAX_SHARDS} shards, and the slack is not negative"
            )


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each duplicate (``doc_id``) to the smallest id with the same text (``linked_id``).

    Null text is treated as empty. Rows with a null id are excluded.
    """
    digest = "unhex(md5(nvl(text, '')))"
    digests = tasks.checkpoint(
        docs.select_id_and_text(documents).select(
            "doc_id", *aliased_columns(digest=digest)
        )
    )
    duplicates = tasks.with_group_aggregates(
        digests,
        "digest",
        "doc_id",
        "copies > 1",
        copies="count(*)",
        linked_id="min(doc_id)",
    )
    return duplicates.filter("doc_id <> linked_id").select("doc_id", "linked_id")


def assign_balanced_shards(
    documents: DataFrame, links: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the UTF-8 byte length of the text plus 1, and ``slot`` is the zero-based position
    within the shard in id order. ``links`` pairs ``doc_id`` with ``linked_id``; direction,
    duplicates and unknown ids are ignored. A cluster is split only if balancing requires it. A node
    with as many links in its current shard as in another does not move. Rows with the same id, or a
    null id, are co-located up to a quarter of a shard, and a text is never split, whatever its
    length. The result is independent of the input partitioning.
    """
    metadata_cols = aliased_columns(
        **_MEASURES, node="xxhash64(doc_id)", tie="monotonically_increasing_id()"
    )
    sized = tasks.checkpoint(
        docs.select_id_and_text(documents).select("doc_id", *metadata_cols)
    )
    total = scalar(sized, "nvl(sum(size), 0)")
    offset_expr = "running_total - size"
    rows = tasks.checkpoint(
        with_running_total(
            sized, ["node"], ["text_crc32", "size", "tie"], "size"
        ).select(
            "doc_id",
            "size",
            "text_crc32",
            *aliased_columns(
                before=offset_expr,
                in_node=f"{offset_expr} <= {total // config.shards // 4}",
            ),
        )
    )
    nodes = (
        rows.filter("in_node")
        .groupBy(*aliased_columns(node="doc_id"))
        .agg(*aliased_columns(size="sum(size)"))
    )
    node_shards, loads = _partition_graph(nodes, links, total, config)

    join_condition = (F.col("doc_id") == F.col("node")) & F.col("in_node")
    joined = tasks.checkpoint(
        rows.join(node_shards.hint("merge"), join_condition, "left").drop("node")
    )
    unassigned = joined.filter("shard IS NULL").drop("shard")
    backfilled = _assign_greedily(
        unassigned, "doc_id, if(in_node, 0, before)", loads, total
    )
    assignments = (
        joined.filter("shard IS NOT NULL")
        .unionByName(backfilled)
        .withColumn("one", F.lit(1))
    )
    return with_running_total(
        assignments, ["shard"], ["doc_id", "before"], "one"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        *aliased_columns(slot="running_total - 1"),
    )


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` (null as empty) to a new Parquet folder per shard."""
    join_key = F.struct("doc_id", *_MEASURES).alias("key")
    with_metadata = docs.select_id_and_text(documents).select(
        "*", *aliased_columns(**_MEASURES)
    )
    texts = with_metadata.select(
        join_key, *aliased_columns(text="nvl(text, '')")
    ).distinct()
    joined = (
        assignments.select(join_key, "shard", "slot", "doc_id")
        .join(texts, "key")
        .drop("key")
    )
    sorted_df = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def count_cross_shard_links(assignments: DataFrame, links: DataFrame) -> int:
    """Count the links that cross shards, ignoring those with unknown or null ids.

    Handles skew on either endpoint: the first join is salted, and links are pre-aggregated per
    shard before the second.
    """
    shards = assignments.groupBy(*aliased_columns(doc_id="bigint(doc_id)")).agg(
        *aliased_columns(shard="min(shard)")
    )
    edges = links.select(
        *aliased_columns(doc_id="bigint(doc_id)", linked_id="bigint(linked_id)")
    )
    with_source_shard = tasks.salted_join(edges, shards, "doc_id", "linked_id")
    link_counts = with_source_shard.groupBy("linked_id", "shard").agg(
        *aliased_columns(links="count(*)")
    )
    with_both_shards = link_counts.join(shards.toDF("linked_id", "other"), "linked_id")
    return scalar(with_both_shards.filter("shard <> other"), "nvl(sum(links), 0)")


def _assign_greedily(
    rows: DataFrame,
    key_expr: str,
    loads: np.ndarray,
    total: int,
    slack: float | None = None,
) -> DataFrame:
    """Add ``shard`` by assigning hash buckets, largest first, to the least-loaded shard.

    Updates ``loads`` in place. With ``slack``, a bucket is left unassigned if assigning it would
    prevent the final shard sizes from being within that tolerance of the mean.
    """
    num_buckets = min(_LOTS_PER_SHARD * len(loads), _MAX_LOTS)
    hash_expr = f"xxhash64({key_expr})"
    # An oversized row gets its own bucket, which at most doubles the bucket count.
    rows = rows.withColumn(
        "lot",
        F.expr(
            f"if(size > {total // num_buckets}, {hash_expr}, pmod({hash_expr}, {num_buckets}))"
        ),
    )
    mean, assignments = total / len(loads), []
    min_load, capacity = (
        (0, np.inf) if slack is None else (mean * (1 - slack), mean * (1 + slack))
    )
    # Bytes left over after bringing every shard up to the minimum load.
    spare_bytes = np.inf if slack is None else total + 0.5 - loads.clip(min_load).sum()
    load_heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))

    for bucket, size in sorted(
        rows.groupBy("lot").sum("size").collect(), key=lambda r: (-r[1], r[0])
    ):
        load, shard = load_heap[0]
        excess = max(load + size, min_load) - max(load, min_load)
        if load + size <= capacity and excess <= spare_bytes:
            heapq.heapreplace(load_heap, (load + size, shard))
            assignments.append((bucket, shard))
            loads[shard], spare_bytes = load + size, spare_bytes - excess
    lookup = create_literal_table(rows.sparkSession, assignments, "lot long, shard int")
    return rows.join(F.broadcast(lookup), "lot", "left").drop("lot")


class _Graph(NamedTuple):
    """Nodes (``node``, ``size``, ``degree``) and edges (``node``, ``neighbour``, ``weight``)."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, sizes: DataFrame, edges: DataFrame, how: str) -> "_Graph":
        """Build and checkpoint a graph. The join type ``how`` keeps or drops isolated nodes."""
        edges = tasks.checkpoint_to_parquet(edges)
        degrees = edges.groupBy("node").agg(*aliased_columns(degree="sum(weight)"))
        return cls(tasks.checkpoint_to_parquet(sizes.join(degrees, "node", how)), edges)

    def around(self, nodes: DataFrame, **columns: str) -> DataFrame:
        """Join each edge with the given ``columns`` from its neighbour's row in ``nodes``."""
        neighbours = nodes.select(*aliased_columns(neighbour="node", **columns))
        return tasks.salted_join(self.edges, neighbours, "neighbour", "node")


def _partition_graph(
    nodes: DataFrame, links: DataFrame, total: int, config: ShardingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``shard`` of each linked ``node`` and the resulting shard loads in bytes."""
    endpoints = links.select(
        *aliased_columns(a="bigint(doc_id)", b="bigint(linked_id)")
    ).filter("a <> b")
    edges = endpoints.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "1L AS weight"
    ).distinct()
    graph = _Graph.of(nodes, edges, "inner")
    finer_graphs = []
    while len(finer_graphs) < config.levels and not graph.edges.isEmpty():
        labelled = tasks.checkpoint_to_parquet(_with_labels(graph))
        finer_graphs.append(graph._replace(nodes=labelled))
        graph = _contract_graph(finer_graphs[-1])

    loads = np.zeros(config.shards, np.int64)
    state = graph.nodes.withColumn("shard", F.lit(None))
    while True:
        # A cluster that fits in no shard is deferred to the next finer level, where it is split.
        slack = config.slack if finer_graphs else None
        unassigned = state.filter("shard IS NULL")
        assigned = _assign_greedily(
            unassigned.drop("shard"), "node", loads, total, slack
        )
        state = state.filter("shard IS NOT NULL").unionByName(assigned)
        state = _refine_partition(state, graph, loads, total, config)
        if not finer_graphs:
            return state.select("node", "shard"), loads
        graph = finer_graphs.pop()
        label_shards = state.select(*aliased_columns(label="node"), "shard")
        state = tasks.checkpoint(
            tasks.salted_join(graph.nodes, label_shards, "label", "node").drop("label")
        )


def _node_priority(seed: int) -> str:
    """Return a SQL expression for a node's degree, with ties broken by a seeded hash."""
    return f"(degree + pmod(xxhash64(node, {seed}), 1000003) / 1000003)"


def _with_labels(graph: _Graph) -> DataFrame:
    """Add ``label``: the node's own id, or that of a neighbour whose rank is a local maximum.

    A node picks the candidate with the highest edge weight, unless its edge to some other node is
    at least twice as heavy.
    """
    ranked = graph.nodes.withColumn(
        "rank", F.expr(f"struct({_node_priority(0)} AS rank, node)")
    )
    max_aggs = aliased_columns(highest="max(their_rank)", heaviest="max(weight)")
    neighbour_stats = (
        graph.around(ranked, their_rank="rank").groupBy("node").agg(*max_aggs)
    )
    ranked = tasks.checkpoint(ranked.join(neighbour_stats, "node", "left"))
    candidates = graph.around(ranked.filter("rank > highest"), their_rank="rank")
    best_candidates = candidates.groupBy("node").agg(
        *aliased_columns(best="max(struct(weight, their_rank))")
    )
    label = aliased_columns(
        label="if(2 * best.weight > heaviest, best.their_rank.node, node)"
    )
    return ranked.join(best_candidates, "node", "left").select(
        *graph.nodes.columns, *label
    )


def _contract_graph(graph: _Graph) -> _Graph:
    """Return the coarser graph with one node per label."""
    weight_agg = aliased_columns(weight="sum(weight)")
    label_weights = (
        graph.around(graph.nodes, there="label")
        .groupBy("node", "there")
        .agg(*weight_agg)
    )
    edges = (
        tasks.salted_join(
            label_weights, graph.nodes, "node", "there", counted=graph.edges
        )
        .filter("label <> there")
        .groupBy(*aliased_columns(node="label", neighbour="there"))
        .agg(*weight_agg)
    )
    sizes = graph.nodes.groupBy(*aliased_columns(node="label")).agg(
        *aliased_columns(size="sum(size)")
    )
    return _Graph.of(sizes, edges, "left")


def _refine_partition(
    state: DataFrame,
    graph: _Graph,
    loads: np.ndarray,
    total: int,
    config: ShardingConfig,
) -> DataFrame:
    """Move nodes until no more moves are proposed or approved. Updates ``loads`` in place."""
    idle_sweeps, candidates = 0, []
    for sweep in range(0 if graph.edges.isEmpty() else config.sweeps):
        proposals = tasks.checkpoint_to_parquet(
            _propose_moves(state, graph, sweep, config.shards)
        )
        move_sizes = (
            proposals.filter("merit IS NOT NULL")
            .groupBy("may_move", *_MOVE)
            .sum("size")
        )
        sort_order = (
            F.desc("may_move"),
            F.desc("merit"),
            F.xxhash64(*_MOVE, F.lit(sweep)),
        )
        candidates = move_sizes.orderBy(*sort_order).take(_MOVES_PER_SWEEP)
        moves = np.array(
            sorted(row[1:] for row in candidates if row.may_move), np.int64
        ).reshape(-1, 5)
        approved = moves[approve_moves(moves, loads, total, config.slack), :4].tolist()
        approved_df = create_literal_table(
            state.sparkSession, approved, ", ".join(f"{c} int" for c in _MOVE)
        )
        state = proposals.join(
            F.broadcast(approved_df.withColumn("granted", F.lit(True))), _MOVE, "left"
        )
        new_shard = aliased_columns(shard="if(granted AND may_move, target, shard)")
        state = state.select("node", "size", "degree", *new_shard)
        idle_sweeps = 0 if approved else idle_sweeps + 1
        if not candidates or idle_sweeps == 2:
            return state
    if candidates:
        pending_bytes = sum(row[-1] for row in candidates)
        log.warning(
            "%d bytes still wanted to move after %d sweeps",
            pending_bytes,
            config.sweeps,
        )
    return state


def _propose_moves(
    state: DataFrame, graph: _Graph, sweep: int, shards: int
) -> DataFrame:
    """Add each node's best alternative shard (``target``) and its gain score (``merit``), if any.

    To stop two neighbours from swapping shards indefinitely, a node ``may_move`` only towards a
    higher-ranked neighbour. High-degree nodes rank high in even sweeps and low in odd ones.
    """
    ranked = state.withColumn(
        "rank", F.expr(f"{_node_priority(sweep // 2)} * {(-1) ** sweep}")
    )
    votes = (
        graph.around(ranked, there="shard", their_rank="rank")
        .groupBy("node", "there")
        .agg(*aliased_columns(votes="sum(weight)", highest="max(their_rank)"))
    )
    vote_aggs = aliased_columns(
        at_home="nvl(max(votes) FILTER (WHERE there = shard), 0)",
        best="max(struct(votes, highest, there)) FILTER (WHERE there <> shard)",
    )
    proposal_cols = aliased_columns(
        target="best.there",
        merit="int(floor(log2((best.votes - at_home) / size)))",
        may_move="best.highest > rank",
        lot=f"int(pmod(xxhash64(node, {sweep}), {max(_MOVING_LOTS // shards**2, 1)}))",
    )
    aggregated = (
        ranked.join(votes.hint("merge"), "node", "left")
        .groupBy(ranked.columns)
        .agg(*vote_aggs)
    )
    return aggregated.select(*state.columns, *proposal_cols)


def approve_moves(
    moves: np.ndarray, loads: np.ndarray, total: int, slack: float
) -> np.ndarray:
    """Return a mask of the approved (shard, target, merit, lot, bytes) rows in ``moves``.

    All moves start out approved so that opposing moves can offset each other. The lowest-gain moves
    are then rolled back while any shard exceeds its capacity, or while the unlinked remainder of
    ``total`` is too small to backfill the underloaded shards. Updates ``loads`` in place.
    """
    source, target, gain, bucket, size = moves.T
    mean = total / len(loads)
    capacity = np.maximum(mean * (1 + slack), loads)
    min_load = mean * (1 - slack)
    lower_bounds = np.minimum(min_load, loads)
    backfill_budget = max(total - loads.sum(), np.maximum(min_load - loads, 0).sum())
    by_gain = np.lexsort((bucket, gain))

    def build_queues(shards: np.ndarray) -> list[Iterator[int]]:
        by_shard = by_gain[np.argsort(shards[by_gain], kind="stable")]
        ends = np.bincount(shards, minlength=len(loads)).cumsum()
        return list(map(iter, np.split(by_shard, ends[:-1])))

    incoming = build_queues(target)
    outgoing = build_queues(source)
    approved = np.ones(len(moves), bool)
    np.add.at(loads, target, size)
    np.subtract.at(loads, source, size)
    while True:
        if (loads > capacity).any():
            queue = incoming[np.argmax(loads - capacity)]
        elif np.maximum(min_load - loads, 0).sum() > backfill_budget + 0.5:
            queue = outgoing[np.argmax(lower_bounds - loads)]
        else:
            return approved
        move = next(move for move in queue if approved[move])
        approved[move] = False
        loads[target[move]] -= size[move]
        loads[source[move]] += size[move]
