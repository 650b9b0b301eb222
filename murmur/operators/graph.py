"""Friendship graph from reviewer friend lists: edges, degrees, one-way links, components,
two-hop neighbourhoods.

A profile counts once, by its latest version. Users whose friend text contains ``None``
anywhere are dropped (the sentinel ``None`` for "no friends" included). Lists split on ``, ``
with repeats removed; self-links are dropped; friends without a row of their own are kept.
Edges are undirected and distinct, stored with ``src < dst``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.lists import parse_friends
from murmur.functions.values import round2
from murmur.operators.overlap import count_sharing
from murmur.operators.ranking import global_rank
from murmur.session import fresh_dir, work_dir


def latest_versions(reviewers: DataFrame, key: str = "user_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    ``max_by`` aggregates partially per task, so repeated versions collapse before the shuffle. The
    key is the grouping column itself, so that a filter on it moves below the aggregation.
    """
    rest = [c for c in reviewers.columns if c != key]
    latest = reviewers.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(version)).alias("_r"))
    return latest.select(*[key if c == key else f"_r.{c}" for c in reviewers.columns])


def friend_lists(reviewers: DataFrame, substring_sentinel: bool = True) -> DataFrame:
    """``(user_id, friends)`` of the latest profiles, friend ids as a de-duplicated array.

    With ``substring_sentinel`` a friend text containing ``None`` anywhere drops the user;
    otherwise only the exact text ``None`` means an empty list.
    """
    latest = latest_versions(reviewers.select("user_id", "friends", "updated_at"))
    if substring_sentinel:
        latest = latest.where(~F.col("friends").contains("None"))
    return latest.select("user_id", parse_friends(F.col("friends")).alias("friends"))


def listed_pairs(lists: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: each listing of a friend, self-links dropped."""
    pairs = lists.select("user_id", F.explode("friends").alias("friend_id"))
    return pairs.where(F.col("friend_id") != F.col("user_id"))


def friend_edges(reviewers: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src, dst)`` with ``src < dst``."""
    pairs = listed_pairs(friend_lists(reviewers))
    return pairs.select(F.least("user_id", "friend_id").alias("src"),
                        F.greatest("user_id", "friend_id").alias("dst")).distinct()


def node_degrees(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: edges touching each node; isolated users are not nodes."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def ranked_degrees(edges: DataFrame) -> DataFrame:
    """Degrees with ``rank`` by degree descending, ties by node, over all nodes."""
    ranked = global_rank(node_degrees(edges), [F.desc("degree"), F.asc("node")])
    return ranked.select("node", "degree", "rank")


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: node count, edge count (lines) and mean degree 2E/N rounded half-even.

    Both counts come from the degree table: each edge line adds two to the degree sum.
    """
    totals = node_degrees(edges).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("degree") / 2, F.lit(0)).cast("bigint").alias("edges"))
    return totals.select("nodes", "edges",
                         round2(F.try_divide(2 * F.col("edges"), F.col("nodes"))).alias("avg_degree"))


def one_way_friendships(reviewers: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: u lists f, f is a kept user, and f's list omits u."""
    lists = friend_lists(reviewers)
    kept = lists.where(F.size("friends") > 0)
    pairs = listed_pairs(kept)
    known = pairs.join(kept.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
    back = pairs.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return known.join(back, ["user_id", "friend_id"], "left_anti").select("user_id", "friend_id")


def friends_of(reviewers: DataFrame, user: str | DataFrame, exclude: str | None = None) -> DataFrame:
    """``friend_id`` of one user's latest list, less ``exclude``; the text ``None`` gives none."""
    lists = friend_lists(reviewers, substring_sentinel=False)
    if isinstance(user, DataFrame):
        mine = lists.join(F.broadcast(user.select("user_id")), "user_id", "left_semi")
    else:
        mine = lists.where(F.col("user_id") == user)
    friends = mine.select(F.explode("friends").alias("friend_id"))
    if exclude is not None:
        friends = friends.where(F.col("friend_id") != exclude)
    return friends.distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``edges``: the smallest node id it can reach.

    Alternates two steps until every node points straight at the smallest node of its component.
    The small-star step hangs a node's smaller neighbours under the smallest of them; the large-star
    step hangs a node's larger neighbours under its own smallest neighbour. The number of rounds grows
    with the logarithm of the longest path, and nothing ends the loop but a fixed point. Both sides
    of every join are written first, so adaptive execution can split a node with very many edges.
    """
    work_dir(edges.sparkSession)

    def down(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")]

    links = edges.select(*down(F.col("src"), F.col("dst"))).where("node != parent").distinct().checkpoint()
    while True:
        smallest = links.groupBy("node").agg(F.min("parent").alias("least")).checkpoint()
        moved = links.join(smallest, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        hung = (moved.where("node != parent")
                .unionByName(smallest.select("node", F.col("least").alias("parent"))).distinct().checkpoint())
        above = (hung.groupBy("node").agg(F.min("parent").alias("least"))
                 .select(F.col("node").alias("parent"), "least").checkpoint())
        lifted = (hung.join(above, "parent", "left")
                  .select("node", F.coalesce("least", "parent").alias("parent"), F.col("least").isNotNull().alias("_up")))
        links = lifted.groupBy("node", "parent").agg(F.max("_up").alias("_up")).checkpoint()
        state = links.agg(F.count(F.lit(1)).alias("links"), F.max("_up").alias("up")).first()
        if not state["up"] and state["links"] == above.count():
            break
    tops = links.select(F.col("parent").alias("node")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(
        tops.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: component = smallest node id reachable from the node."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, number)`` in the order of the names, from 0, and both directions of every edge as numbers ``(a, b)``.

    Both are written once, so that steps which need them several times don't build the graph again.
    """
    spark = edges.sparkSession
    path = fresh_dir(spark, "numbered")
    edges.select("src", "dst").write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    (global_rank(ends, [F.asc("node")]).select("node", (F.col("rank") - 1).cast("int").alias("number"))
     .write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    (edges.join(nodes.select(F.col("node").alias("src"), F.col("number").alias("a")), "src")
     .join(nodes.select(F.col("node").alias("dst"), F.col("number").alias("b")), "dst").select("a", "b")
     .select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
     .write.parquet(f"{path}/links"))
    return nodes, spark.read.parquet(f"{path}/links")


def not_new(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(row, column)``: every node with itself and with its direct friends."""
    return links.toDF("row", "column").unionByName(nodes.select(F.col("number").alias("row"), F.col("number").alias("column")))


def two_hop_counts(edges: DataFrame, hot_degree: int | None = None) -> DataFrame:
    """``(node, direct, two_hop)``: degree, and distinct nodes exactly two steps away.

    ``hot_degree`` is accepted for older callers only: very popular nodes need no threshold any more.
    """
    nodes, links = numbered(edges)
    direct = links.groupBy(F.col("a").alias("number")).agg(F.count(F.lit(1)).alias("direct"))
    far = count_sharing(links.toDF("row", "via"), links.toDF("column", "via"), not_new(nodes, links))
    return (nodes.join(direct, "number").join(far.withColumnRenamed("row", "number"), "number", "left")
            .select("node", "direct", F.coalesce("columns", F.lit(0)).cast("bigint").alias("two_hop")))


def listing_periods(profiles: DataFrame) -> DataFrame:
    """``(user_id, friend_id, listed_from, listed_until)``: every unbroken run of versions that list a friend.

    ``profiles`` has one row per user and ``updated_at``. ``listed_until`` is the time of the first version
    without the friend, null while the newest still lists it. A version whose friend text contains ``None``
    lists nobody.
    """
    by_user = Window.partitionBy("user_id").orderBy("updated_at")
    versions = profiles.select("user_id", "friends", "updated_at", F.row_number().over(by_user).alias("version"),
                               F.lead("updated_at").over(by_user).alias("next_at"))
    listed = (versions.where(~F.col("friends").contains("None"))
              .select("user_id", F.explode(parse_friends(F.col("friends"))).alias("friend_id"), "version", "updated_at", "next_at")
              .where("friend_id != user_id"))
    turn = F.row_number().over(Window.partitionBy("user_id", "friend_id").orderBy("version"))
    return (listed.withColumn("run", F.col("version") - turn).groupBy("user_id", "friend_id", "run")
            .agg(F.min("updated_at").alias("listed_from"), F.max_by("next_at", "version").alias("listed_until")).drop("run"))
