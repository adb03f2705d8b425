"""Find members that share multiple groups, avoiding a quadratic pair explosion on large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import rank_all, top_n
from shoptrail.workspace import materialize, release_materialized, hash_repartition

MAX_SMALL_GROUP_SIZE = 32
PIVOTS_PER_CELL = 2


def count_shared_groups(
    memberships: DataFrame, min_shared: int, size_cutoff: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return all pairs `a < b` that share at least `min_shared` groups, with the exact count as `shared`.

    `memberships` holds distinct `group, member` rows. Pairs in groups of up to `size_cutoff` members are
    counted directly. Larger groups go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): candidate
    generation skips each member's `min_shared - 1` largest groups. A qualifying pair is still generated by its
    smallest shared group, and the skipped groups are added back by lookup. This avoids expanding the largest
    groups into pairs.
    """
    large_sizes = materialize(
        memberships.groupBy("group").count().filter(col("count") > size_cutoff)
    )
    counts = _pair_counts(join_lookup(memberships, large_sizes, ["group"], "left_anti"))
    if not large_sizes.isEmpty():
        large_groups = materialize(join_lookup(memberships, large_sizes, ["group"]))
        skipped = materialize(
            top_n(large_groups, ["member"], [desc("count"), "group"], min_shared - 1)
        )
        prefix_memberships = materialize(
            large_groups.join(skipped, ["group", "member"], "left_anti")
        )
        candidates = materialize(
            _sum_shared_counts(
                counts, _tiled_pair_counts(prefix_memberships, size_cutoff)
            )
        )
        counts = _sum_shared_counts(
            candidates, _find_skipped_shared_groups(candidates, skipped, large_groups)
        )
    return counts.filter(col("shared") >= min_shared)


def find_minhash_candidates(sets: DataFrame, bands: int) -> DataFrame:
    """Return `member` pairs `a < b` whose `hashes` arrays collide in an LSH band of two MinHash values.

    Sets with Jaccard similarity s become candidates with probability 1 - (1 - s ** 2) ** bands, so sets with
    little overlap are rarely paired.
    """

    def minhash(index: int) -> Column:
        return array_min(
            transform("hashes", lambda value: xxhash64(value, col("band") * 2 + index))
        )

    banded = hash_repartition(sets, "member").withColumn(
        "band", expr(f"explode(sequence(1, {bands}))")
    )
    buckets = materialize(
        banded.select(xxhash64(minhash(0), minhash(1)).alias("group"), "member")
    )
    return count_shared_groups(buckets, 1).drop("shared")


def _sum_shared_counts(counts: DataFrame, other_counts: DataFrame) -> DataFrame:
    return (
        counts.unionByName(other_counts)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def _pair_counts(small_groups: DataFrame) -> DataFrame:
    return (
        small_groups.groupBy("group")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("members", posexplode("members").alias("position", "a"))
        .select(
            "a",
            explode(F.slice("members", col("position") + 2, size("members"))).alias(
                "b"
            ),
        )
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )


def _find_skipped_shared_groups(
    pairs: DataFrame, skipped: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return one row per pair and shared group that the prefix filter skipped for at least one member."""
    return (
        pairs.selectExpr("a", "b", "stack(2, a, b, b, a) AS (member, partner)")
        .join(skipped.select("member", "group"), "member")
        .join(
            large_groups.select("group", col("member").alias("partner")),
            ["group", "partner"],
            "left_semi",
        )
        .select("a", "b", "group")
        .distinct()
        .select("a", "b", lit(1).alias("shared"))
    )


def _tiled_pair_counts(memberships: DataFrame, block_size: int) -> DataFrame:
    """Count pairs with a blocked self-join, which distributes each group's work across tasks."""
    block_counts = memberships.groupBy("group").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        join_lookup(memberships, block_counts, ["group"])
        .groupBy(
            "group", "blocks", pmod(xxhash64("member"), col("blocks")).alias("block")
        )
        .agg(collect_list("member").alias("members"))
    )
    j_range = sequence("block", col("blocks") - 1)
    i_range = sequence(lit(0), "block")
    left = blocks.select(
        "group", col("block").alias("i"), explode(j_range).alias("j"), "members"
    )
    right = blocks.select(
        "group",
        explode(i_range).alias("i"),
        col("block").alias("j"),
        col("members").alias("partners"),
    )
    tile_keys = ["group", "i", "j"]
    return (
        hash_repartition(left, *tile_keys)
        .join(hash_repartition(right, *tile_keys).hint("merge"), tile_keys)
        .withColumn("member", explode("members"))
        .withColumn("partner", explode("partners"))
        .filter("i < j OR member < partner")
        .groupBy(
            least("member", "partner").alias("a"),
            greatest("member", "partner").alias("b"),
        )
        .agg(count("*").alias("shared"))
    )


def linked_components(
    memberships: DataFrame, min_shared: int, pivots: int = PIVOTS_PER_CELL
) -> DataFrame:
    """Connect members that share at least `min_shared` groups; return `node, component` for linked members.

    `memberships` holds distinct `group, member` rows. Connected components only need a spanning set of edges,
    so no group is expanded into all of its pairs. A *cell* holds members known to share a given set of groups.
    Each member is compared with the cell's highest-degree members (the pivots), which are then removed from
    the cell. If the remaining members span multiple components, the cell is split by one more shared group.
    At a depth of `min_shared` groups, all members of a cell are linked by definition. The result is exact.
    """
    members = materialize(_candidate_memberships(memberships, min_shared))
    seeds = members.filter(col("larger_groups") >= min_shared - 1)
    cells = seeds.select(array("group").alias("cell"), "member", "degree")
    edges = members.select(
        col("member").alias("src"), col("member").alias("dst")
    ).limit(0)
    for depth in range(1, min_shared):
        top_members = top_n(cells, ["cell"], [desc("degree"), desc("member")], pivots)
        cell_pivots = top_members.groupBy("cell").agg(
            collect_list(struct("degree", "member")).alias("pivots")
        )
        cells = materialize(join_lookup(cells, materialize(cell_pivots), ["cell"]))
        components = connected_components(
            edges.unionByName(_pivot_links(cells, members, min_shared))
        )
        edges = components.toDF("src", "dst")

        unresolved = _find_unresolved_cells(cells, components)
        if unresolved.isEmpty():
            return components
        eligible_members = members.filter(
            col("larger_groups") >= min_shared - depth - 1
        ).drop("degree")
        split = materialize(_split_cells(unresolved, eligible_members))
        cells = materialize(
            join_lookup(
                split,
                materialize(_find_repeated_keys(split, "cell")),
                ["cell"],
                "left_semi",
            )
        )
        release_materialized(unresolved, split)
    centres = materialize(cells.groupBy("cell").agg(F.min("member").alias("dst")))
    star_edges = join_lookup(cells, centres, ["cell"]).select(
        col("member").alias("src"), "dst"
    )
    return connected_components(edges.unionByName(star_edges))


def _find_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1")


def _candidate_memberships(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return the memberships that can contribute to an edge, with groups renumbered by ascending size.

    Cells are extended in that order, so a member joins a cell only if it has enough `larger_groups` left to
    reach `min_shared`. This prunes members that cannot qualify from the cells of large groups.
    """
    ranks = rank_all(
        materialize(_find_repeated_keys(memberships, "group")), [], ["count", "group"]
    ).drop("count")
    shared = materialize(
        join_lookup(memberships, ranks, ["group"]).selectExpr("rank AS group", "member")
    )
    degrees = (
        shared.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter(col("degree") >= min_shared)
    )
    largest_groups = top_n(shared, ["member"], [desc("group")], min_shared)
    return (
        join_lookup(shared, degrees, ["member"])
        .join(largest_groups, ["group", "member"], "left")
        .select(
            "group",
            "member",
            "degree",
            (coalesce("rank", lit(min_shared)) - 1).alias("larger_groups"),
        )
    )


def _pivot_links(cells: DataFrame, members: DataFrame, min_shared: int) -> DataFrame:
    """Return edges from members to higher-ranked pivots with which they share at least `min_shared` groups.

    Each pair is verified by scanning the groups of its lower-degree member.
    """
    candidates = (
        cells.withColumn("pivot", explode("pivots"))
        .filter(col("pivot") > struct("degree", "member"))
        .select(col("member").alias("src"), col("pivot.member").alias("dst"))
        .distinct()
    )
    return (
        candidates.join(members.select(col("member").alias("src"), "group"), "src")
        .join(
            members.select(col("member").alias("dst"), "group"),
            ["dst", "group"],
            "left_semi",
        )
        .groupBy("src", "dst")
        .count()
        .filter(col("count") >= min_shared)
        .drop("count")
    )


def _find_unresolved_cells(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-pivot members of each cell where they still span multiple components.

    `inside` flags members of the dominant component, the one with the highest total degree in the cell.
    """
    non_pivots = cells.filter(
        ~array_contains("pivots", struct("degree", "member"))
    ).drop("pivots")
    if non_pivots.isEmpty():
        return non_pivots
    labelled = join_lookup(
        non_pivots, components.withColumnRenamed("node", "member"), ["member"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "member"))
    mixed_cells = (
        labelled.groupBy("cell", "component")
        .agg(F.sum("degree").alias("load"))
        .groupBy("cell")
        .agg(
            F.max(struct("load", "component"))["component"].alias("heaviest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    unresolved = join_lookup(labelled, materialize(mixed_cells), ["cell"])
    return materialize(
        unresolved.selectExpr(
            "cell", "member", "degree", "component = heaviest AS inside"
        )
    )


def _split_cells(unresolved: DataFrame, members: DataFrame) -> DataFrame:
    """Split each cell into child cells by appending one more group.

    Members of the dominant component (`inside`) are already connected, so a child cell is only needed if it
    contains an outside member. Inside members are joined via their own groups or via the child cells, whichever
    are fewer. This avoids expanding all groups of a connected, high-degree member in each of its cells.
    """
    outside = (
        unresolved.filter("NOT inside")
        .join(members, "member")
        .filter(col("group") > element_at("cell", -1))
    )
    children = materialize(outside.select("cell", "group").distinct())
    inside = join_lookup(
        unresolved.filter("inside"),
        materialize(children.groupBy("cell").count()),
        ["cell"],
    )
    via_member = (
        inside.filter("degree <= count")
        .join(members, "member")
        .join(children, ["cell", "group"], "left_semi")
    )
    via_cell = (
        inside.filter("degree > count")
        .join(children, "cell")
        .join(members, ["member", "group"], "left_semi")
    )
    columns = [array_append("cell", col("group")).alias("cell"), "member", "degree"]
    return (
        outside.select(columns)
        .union(via_member.select(columns))
        .union(via_cell.select(columns))
    )
