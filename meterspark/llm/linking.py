"""Turn buckets of candidate texts into connected components of verified matches, without materializing all pairs.

Any two texts that share a bucket are either compared or already connected, whatever the bucket's size.

1. A bucket's lowest-ranked member is its leader, and all buckets with the same leader form a *candidate
   group*. Near duplicates share many buckets but few groups, so their texts are shuffled only a few times.
2. Each text is assigned to one of its groups, its *home*. A large group is split into small overlapping
   tiles, which connects a big cluster of near duplicates at a cost linear in its size.
3. In each group that still spans several components, all texts outside the largest component are compared
   with all other members, in tiles of bounded size.

A task returns only the links that merge two components, so it emits fewer links than it receives texts.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.llm.batches import map_groups
from meterspark.operators.components import connected_components
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.workspace import materialize

# In the first pass a text's weight is its byte length clamped to this range, so that a tile has 16 to 128 texts.
LEAST_WEIGHT, MOST_WEIGHT = 4 << 10, 32 << 10
SMALL_BLOCK_WEIGHT = 512 << 10
# A second-pass tile has two blocks. Each holds about this many bytes, or one longer text.
LARGE_BLOCK_BYTES = 4 << 20

# Maps a batch's texts, their component roots and its tile bounds to pairs of merged roots, the larger first.
TileLinker = Callable[[pa.Array, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class TextComparator(Protocol):
    """Compares the texts of one batch, addressed by index."""

    def screen(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` that pass the prefilter, most likely match first."""

    def confirm(self, index: int, other_index: int) -> bool:
        """Return whether two texts that have just passed :meth:`screen` match."""


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    leaders = aggregate_by(
        postings, ["bucket"], leader="min(rank)", size="count(*)"
    ).filter("size > 1")
    return (
        lookup_join(postings, leaders, ["bucket"]).select("leader", "node").distinct()
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each text to a tile of its home group, and one in four to a second tile so that tiles overlap."""
    block_counts = aggregate_by(
        members, ["leader"], blocks=f"ceil(sum(weight) / {SMALL_BLOCK_WEIGHT})"
    )
    blocks_sql = "transform(if(pmod(hash(node), 4) = 0, array(0, 1), array(0)), n -> pmod(xxhash64(node, n), blocks))"
    return (
        lookup_join(members, block_counts, ["leader"])
        .selectExpr("node", "leader", f"explode(array_distinct({blocks_sql})) AS block")
        .selectExpr("node", "node AS root", "xxhash64(leader, block) AS tile")
    )


def _assign_remaining_tiles(
    candidate_groups: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign tiles so that any two group members not connected by ``links`` share one, unless already compared."""
    roots = members.join(links, "node", "left").selectExpr(
        "node", "weight", "load", "leader AS home", "coalesce(parent, node) AS root"
    )
    group_members = candidate_groups.join(roots, "node")
    unresolved_groups = aggregate_by(
        aggregate_by(
            group_members,
            ["leader", "root"],
            weight="sum(weight)",
            load="sum(load)",
            at_home="every(home = leader)",
        ),
        ["leader"],
        main="max(struct(load, root)).root",
        main_load="max(load)",
        rest_load="sum(load) - max(load)",
        have_met=f"every(at_home) AND sum(weight) <= {SMALL_BLOCK_WEIGHT}",
    ).filter("rest_load > 0 AND NOT have_met")
    block_counts = unresolved_groups.selectExpr(
        "leader",
        "main",
        f"ceil(rest_load / {LARGE_BLOCK_BYTES}) AS rests",
        f"ceil(main_load / least(greatest(rest_load, {LARGE_BLOCK_BYTES // 8}), {LARGE_BLOCK_BYTES})) AS mains",
    )
    block_assignments = derive(
        lookup_join(group_members, block_counts, ["leader"]),
        block="if(root = main, rests + pmod(xxhash64(node), mains), pmod(xxhash64(node), rests))",
    )
    return (
        block_assignments.selectExpr(
            "*",
            "explode(sequence(0L, rests + if(root = main, 0, mains) - 1)) AS partner",
        )
        .filter("partner != block")
        .selectExpr(
            "node",
            "root",
            "xxhash64(leader, least(block, partner), greatest(block, partner)) AS tile",
        )
    )


def _merge_linked_groups(
    comparator: TextComparator, roots: np.ndarray, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Merge the components of one tile wherever two of their texts match, and yield the merged root pairs."""
    tile_roots = roots[start:stop]
    # Process the largest component last. By then every other text has been screened against it in bulk.
    _, component_ids, component_sizes = np.unique(
        tile_roots, return_inverse=True, return_counts=True
    )
    order = start + np.argsort(component_sizes[component_ids])
    for position, index in enumerate(order[:-1].tolist()):
        others = order[position:][roots[order[position:]] != roots[index]]
        if not len(others):
            return
        candidates = comparator.screen(index, others)
        while len(candidates):
            other_index = candidates[0]
            candidates = candidates[1:]
            if comparator.confirm(index, other_index):
                min_root, max_root = sorted((roots[index], roots[other_index]))
                tile_roots[tile_roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
                yield max_root, min_root


def make_sequential_linker(
    comparator_factory: Callable[[pa.Array], TextComparator],
) -> TileLinker:
    """Build a tile linker that checks each text in turn against the candidates from a :class:`TextComparator`."""

    def link_tiles(
        texts: pa.Array, roots: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        comparator, roots = comparator_factory(texts), roots.copy()
        links = [
            pair
            for tile in pairwise(bounds.tolist())
            for pair in _merge_linked_groups(comparator, roots, *tile)
        ]
        return tuple(np.array(links, np.int64).reshape(-1, 2).T)

    return link_tiles


def _verify_links(
    tile_assignments: DataFrame, members: DataFrame, link_tiles: TileLinker
) -> DataFrame:
    def link_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes, parents = link_tiles(batch["text"], batch["root"].to_numpy(), bounds)
        yield pa.record_batch({"node": nodes, "parent": parents})

    return map_groups(
        tile_assignments.join(members.select("node", "text"), "node"),
        ["tile"],
        link_batch,
        "node bigint, parent bigint",
    )


def link_texts(
    postings: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    link_tiles: TileLinker,
    texts_per_block: int = 1024,
) -> DataFrame:
    """Find the connected components of texts that share a bucket and that ``link_tiles`` verifies as matches.

    ``postings`` has the integer columns ``bucket``, ``node`` and the node's ``rank``, and a bounded number of
    rows per node. ``fetch_texts`` adds ``text`` to a DataFrame of nodes; it receives only nodes that share
    a bucket. The result has a ``parent`` for each linked ``node`` except the minimum of its component.
    A block has at most about ``texts_per_block`` texts, which bounds the comparisons in a tile.
    """
    candidate_groups = materialize(_build_candidate_groups(postings), "circles")
    home_groups = aggregate_by(candidate_groups, ["node"], leader="min(leader)")
    texts = fetch_texts(home_groups.select("node")).dropDuplicates(["node"])
    weight_sql = f"least(greatest(octet_length(text), {LEAST_WEIGHT}), {MOST_WEIGHT})"
    load_sql = f"least(greatest(octet_length(text), {LARGE_BLOCK_BYTES // texts_per_block}), {LARGE_BLOCK_BYTES})"
    members = materialize(
        derive(texts.join(home_groups, "node"), weight=weight_sql, load=load_sql),
        "members",
    )

    initial_links = connected_components(
        _verify_links(_assign_initial_tiles(members), members, link_tiles)
    )
    extra_links = materialize(
        _verify_links(
            _assign_remaining_tiles(candidate_groups, members, initial_links),
            members,
            link_tiles,
        ),
        "links",
    )
    return (
        initial_links
        if extra_links.isEmpty()
        else connected_components(initial_links.unionByName(extra_links))
    )


def min_per_component(nodes: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Return the component's minimum ``column``, as ``least``, for each ``digest`` in a multi-row component.

    ``nodes`` has one row per ``node``, which represents ``copies`` rows with the same ``digest``.
    """
    roots = links.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS root"
    ).distinct()
    grouped = nodes.join(roots, "node", "left").filter("root IS NOT NULL OR copies > 1")
    grouped = materialize(
        grouped.selectExpr("digest", column, "coalesce(root, node) AS root"), "groups"
    )
    return lookup_join(
        grouped, aggregate_by(grouped, ["root"], least=f"min({column})"), ["root"]
    ).select("digest", "least")
