"""Resolve country name aliases by linking names that share a country code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct

from panelmart.operators.joins import broadcast_if_small, prepare_for_skew_join
from panelmart.scratch import materialize, save_step, scratch_folder


def find_alias_groups(panel: DataFrame) -> DataFrame:
    """Return each country name's row count and its alias group's most frequent name, name count and code count."""
    named_rows = panel.where("country_name IS NOT NULL")
    pair_counts = materialize(
        named_rows.groupBy("country_name", "country_code").agg(
            count("*").alias("n_rows")
        )
    )
    # Linking each code's names to its minimum name yields the same components as linking all pairs.
    codes = (
        pair_counts.where("country_code IS NOT NULL")
        .groupBy("country_code")
        .agg(F.min("country_name").alias("first"))
    )
    codes = broadcast_if_small(codes)
    roots = connected_components(
        pair_counts.join(codes, "country_code").select("country_name", "first")
    )

    # Count each code once, under its minimum name.
    partial_stats = (
        pair_counts.selectExpr(
            "country_name", "n_rows", "0L AS n_codes", "country_name AS root"
        )
        .union(codes.selectExpr("first", "0L", "1L", "first"))
        .union(roots.selectExpr("node", "0L", "0L", "root"))
    )
    name_stats = materialize(
        partial_stats.groupBy("country_name").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_codes").alias("own_codes"),
            F.min("root").alias("root"),
        )
    )
    group_stats = name_stats.groupBy("root").agg(
        F.min(struct(-col("n_rows"), "country_name"))["country_name"].alias(
            "main_name"
        ),
        count("*").alias("n_names"),
        F.sum("own_codes").alias("n_codes"),
    )
    return name_stats.join(prepare_for_skew_join(group_stats), "root").select(
        "country_name", "main_name", "n_rows", "n_names", "n_codes"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column undirected edge list to `root`, its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and a chain of n nodes takes about
    log n iterations.
    """
    checkpoint_dir = scratch_folder(edges.sparkSession, "components")
    directed_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = save_step(
            _small_star_step(_large_star(directed_edges)), checkpoint_dir
        )
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, counting both directions."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (is_root, name)")
    node_status = endpoints.groupBy("name").agg(
        ((count("*") > 1) & (F.min("is_root") == 0)).alias("unsettled")
    )
    return not node_status.agg(bool_or("unsettled")).first()[0]
