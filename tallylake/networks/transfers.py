"""Graph analysis of donations between candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.domains import CANDIDATE_KEY, CANDIDATES, RECEIPTS
from tallylake.functions.amounts import Money, ratio
from tallylake.operators.graphs import (
    hop_counts,
    assign_node_ids,
    page_rank,
    propagate,
    strongly_connected_components,
)
from tallylake.operators.joins import lookup_join, disable_broadcast
from tallylake.plans.inputs import read_clean
from tallylake.runtime.actions import run_concurrently
from tallylake.runtime.workspace import materialize
from tallylake.terms import PARTY_FUNDING

_DONOR_COLUMN = "sq_candidato_doador"


def find_rings(receipts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the members of each ring, a strongly connected component of the transfer graph.

    A transfer is a positive receipt from one registered candidate to another. A ``ring`` is identified by its
    minimum candidate key. ``given`` is what a member donated within the ring, and ``ring_amount`` is the ring total.
    """
    nodes, transfers = _build_transfer_graph(receipts, candidates)
    members = materialize(
        strongly_connected_components(transfers).join(disable_broadcast(nodes), "id")
    )
    component_lookup = disable_broadcast(members.select("id", "component"))
    internal_transfers = lookup_join(
        transfers, component_lookup.toDF("src", "component"), ["src"]
    )
    internal_transfers = lookup_join(
        internal_transfers,
        component_lookup.toDF("dst", "component"),
        ["dst", "component"],
        "left_semi",
    )
    # Every ring member donates to another member, so the inner join drops only singleton components.
    amount = Money.of("amount")
    donors = disable_broadcast(members).join(
        internal_transfers.groupBy(F.col("src").alias("id")).agg(
            *amount.sum().named("amount")
        ),
        "id",
    )
    rings = donors.groupBy("component").agg(
        F.min("sq_candidato").alias("ring"),
        F.count("*").alias("members"),
        amount.sum().cents().alias("ring_amount"),
    )
    ring_members = lookup_join(donors, disable_broadcast(rings), ["component"])
    return ring_members.select(
        *CANDIDATE_KEY, "ring", "members", amount.cents().alias("given"), "ring_amount"
    )


def rank_patrons(
    receipts: DataFrame, candidates: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute PageRank per year on the reversed transfer graph, so scores flow from recipients to donors.

    Edges are weighted by the amount received. ``influence`` sums to 1 over the candidates who send or receive
    a transfer in a given year.
    """
    nodes, transfers = _build_transfer_graph(receipts, candidates)
    amount = Money.of("amount")
    is_donor = F.col("id") == F.col("src")
    flows = transfers.withColumn("id", F.explode(F.array("src", "dst"))).groupBy("id")
    flows = flows.agg(
        *(amount.only(condition).sum().cents() for condition in (is_donor, ~is_donor))
    ).toDF("id", "given", "received")
    reversed_edges = transfers.select("ano", "dst", "src", amount.size).toDF(
        "network", "src", "dst", "weight"
    )
    ranked = page_rank(reversed_edges, steps).join(flows, "id").join(nodes, "id")
    return ranked.select(
        *CANDIDATE_KEY, F.col("rank").alias("influence"), "given", "received"
    )


def trace_party_money(
    receipts: DataFrame, candidates: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute the share of each campaign's income that comes from parties, directly or within ``steps`` transfers.

    A transfer carries the same share of party funding as its donor's income. ``hops`` is the shortest path
    length from a directly party-funded candidate and is not limited by ``steps``.
    """
    amount = Money.of("vr_receita")
    income = Money.of("income")
    positive_receipts = receipts.where(amount.is_positive)
    is_party_funding = F.col("ds_origem_receita").eqNullSafe(PARTY_FUNDING)
    incomes = positive_receipts.groupBy(*CANDIDATE_KEY).agg(
        *amount.sum().named("income"),
        amount.only(is_party_funding).sum().size.alias("direct"),
    )
    nodes = assign_node_ids(
        incomes.join(candidates.select(*CANDIDATE_KEY).distinct(), list(CANDIDATE_KEY))
    )
    edges = _build_edges(positive_receipts.where(~is_party_funding), nodes)
    edges = lookup_join(
        edges,
        nodes.select(F.col("id").alias("dst"), income.size.alias("income")),
        ["dst"],
    )
    edges = materialize(
        edges.select(
            "src", "dst", ratio(Money.of("amount").size, "income").alias("weight")
        )
    )

    direct_share = ratio("direct", income.size)
    funded_nodes = nodes.where(F.col("direct") > 0).select(
        "id", direct_share.alias("value")
    )
    traversals = (
        lambda: propagate(edges, funded_nodes, funded_nodes, steps),
        lambda: hop_counts(edges, funded_nodes),
    )
    shares, hops = run_concurrently(
        receipts.sparkSession, lambda traversal: traversal(), traversals
    )
    traced = nodes.join(shares, "id", "left").join(hops, "id", "left")
    return traced.select(
        *CANDIDATE_KEY,
        income.cents().alias("income"),
        direct_share.alias("direct_share"),
        F.least(F.zeroifnull("value"), F.lit(1.0)).alias("traced_share"),
        F.col("hops").cast("int"),
    )


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of candidates in which donations can cycle back to the donor."""
    return find_rings(*_read_inputs(spark, data_dir))


def transfer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates by how much other campaigns depend on their transfers."""
    return rank_patrons(*_read_inputs(spark, data_dir))


def party_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's share of income from parties and its hop count from direct party funding."""
    return trace_party_money(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_clean(spark, data_dir, RECEIPTS), read_clean(
        spark, data_dir, CANDIDATES
    )


def _build_transfer_graph(
    receipts: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return nodes (registered candidates with an ``id``) and edges (total ``amount`` from ``src`` to ``dst``)."""
    nodes = assign_node_ids(candidates.select(*CANDIDATE_KEY).dropna().distinct())
    return nodes, materialize(
        _build_edges(receipts.where(Money.of("vr_receita").is_positive), nodes)
    )


def _build_edges(receipts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum receipts into one edge per donor and recipient pair, excluding self-loops."""
    pairs = receipts.where(F.col(_DONOR_COLUMN) != F.col("sq_candidato")).groupBy(
        *CANDIDATE_KEY, _DONOR_COLUMN
    )
    pairs = pairs.agg(*Money.of("vr_receita").sum().named("amount"))
    node_ids = disable_broadcast(nodes.select(*CANDIDATE_KEY, "id"))
    pairs_with_src = lookup_join(
        pairs, node_ids.toDF("ano", _DONOR_COLUMN, "src"), ["ano", _DONOR_COLUMN]
    )
    return lookup_join(
        pairs_with_src, node_ids.toDF(*CANDIDATE_KEY, "dst"), CANDIDATE_KEY
    ).drop("sq_candidato", _DONOR_COLUMN)
