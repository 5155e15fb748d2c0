"""Probability that each app event leads to a first purchase, using an absorbing Markov chain."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.analytics.engagement import filter_app_events
from eventmill.folders import materialize
from eventmill.operators.ordered import SlicedWindow, next_value, running_count
from eventmill.operators.skew import lookup_join
from eventmill.vocabulary import PURCHASES

NAMES_PER_TASK = 1000

_TERMS_SCHEMA = "event_name string, next_name string, weight double"


def compute_purchase_probabilities(
    events: DataFrame, names_per_task: int = NAMES_PER_TASK
) -> DataFrame:
    """Compute the step count, direct conversion count and purchase probability per event name."""
    return solve_absorption_probabilities(
        materialize(count_transitions(events)), names_per_task
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``event_name`` to ``next_name`` before each user's first purchase.

    ``next_name`` is null for a user's last step. ``n_direct`` counts the last steps that are
    followed by a purchase.
    """
    first_purchases = (
        events.filter(F.col("event_name").isin(*PURCHASES))
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("bought_at"))
    )
    app_events = (
        filter_app_events(events).select("user_id", "event_ts", "event_name").dropna()
    )
    steps = (
        lookup_join(app_events, first_purchases, ["user_id"])
        .filter("bought_at IS NULL OR event_ts < bought_at")
        .selectExpr("* EXCEPT (bought_at)", "bought_at IS NOT NULL AS buys")
        .distinct()
    )
    return (
        SlicedWindow(["user_id"], ["event_ts", "event_name"])
        .apply(steps, next_name=next_value(F.col("event_name")))
        .groupBy("event_name", "next_name")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.isnull("next_name") & F.col("buys")).alias("n_direct"),
        )
    )


def solve_absorption_probabilities(
    transitions: DataFrame, names_per_task: int = NAMES_PER_TASK
) -> DataFrame:
    """Solve ``n_steps * p = n_direct + sum(n * p of next_name)`` exactly, by block elimination.

    Each event name is a state. The equations are stored as sparse terms
    ``(event_name, next_name, weight)``, where a null ``next_name`` is the absorbing purchase state.
    Each pass solves blocks of states in terms of the states outside the block, then substitutes
    the results into the remaining equations. A pass eliminates a constant fraction of any chain
    and all low-degree states around a hub, so few passes are needed, usually just one.
    """
    state_counts = transitions.groupBy("event_name").agg(
        F.sum("n").alias("n_steps"), F.sum("n_direct").alias("n_direct")
    )
    terms = lookup_join(
        transitions, state_counts.drop("n_direct"), ["event_name"]
    ).selectExpr(
        "event_name",
        "next_name",
        "if(next_name IS NULL, n_direct, n) / n_steps AS weight",
    )
    pass_results = []
    while not pass_results or not terms.isEmpty():
        blocks = materialize(_independent_blocks(terms, names_per_task))
        block_terms = lookup_join(terms, blocks, ["event_name"], "inner").groupBy(
            "block"
        )
        pass_results.append(
            materialize(block_terms.applyInArrow(_eliminate_block, _TERMS_SCHEMA))
        )
        terms = lookup_join(terms, blocks, ["event_name"], "left_anti")
        if not terms.isEmpty():
            terms = materialize(_substitute_solved_terms(terms, pass_results[-1]))
    solved = pass_results.pop()
    for pass_result in reversed(pass_results):
        solved = solved.union(
            materialize(_substitute_solved_terms(pass_result, solved))
        )
    return state_counts.join(
        solved.selectExpr("event_name", "weight purchase_probability"), "event_name"
    )


def _independent_blocks(terms: DataFrame, names_per_task: int) -> DataFrame:
    """Assign states to blocks such that no term connects two blocks.

    States are ordered by ascending degree to keep the equations sparse. When adjacent states fall
    in different blocks, the one in the later block is deferred to another pass.
    """
    degrees = (
        terms.selectExpr(
            "explode(array_compact(array(event_name, next_name))) AS event_name"
        )
        .groupBy(F.lit(True).alias("all"), "event_name")
        .agg(F.count("*").alias("degree"), F.xxhash64("event_name").alias("lot"))
    )
    degree_window = SlicedWindow(["all"], ["degree", "lot", "event_name"])
    ranked = degree_window.apply(degrees, rank=running_count(F.lit(1)))
    blocks = materialize(
        ranked.selectExpr("event_name", f"(rank - 1) div {names_per_task} block")
    )
    block_terms = lookup_join(terms, blocks, ["event_name"])
    deferred_states = (
        lookup_join(
            block_terms, blocks.toDF("next_name", "next_block"), ["next_name"], "inner"
        )
        .filter("block <> next_block")
        .selectExpr("if(block > next_block, event_name, next_name) AS event_name")
    )
    return blocks.join(deferred_states.distinct(), "event_name", "left_anti")


def _eliminate_block(terms: pa.Table) -> pa.Table:
    """Solve one block's equations so that they depend only on states outside the block."""
    block_states = terms["event_name"].unique()
    states = pa.concat_arrays(
        [block_states, pa.nulls(1, block_states.type), terms["next_name"].unique()]
    ).unique()
    weights = np.zeros((len(block_states), len(states)))
    indices = [
        pc.index_in(terms[col], states).to_numpy()
        for col in ("event_name", "next_name")
    ]
    weights[tuple(indices)] = terms["weight"]
    internal_weights, external_weights = np.hsplit(weights, [len(block_states)])
    solution = np.linalg.solve(
        np.eye(len(block_states)) - internal_weights, external_weights
    ).clip(0, 1)
    # Use the transitive closure to give unreachable states an exact 0, not floating-point noise.
    reachability = np.sign(np.eye(len(block_states)) + internal_weights).astype(
        np.float32
    )
    for _ in range(len(block_states).bit_length()):
        reachability = np.sign(reachability @ reachability)
    solution[reachability @ external_weights == 0] = 0
    # Keep the purchase term for every state, even when its weight is 0.
    rows, columns = np.nonzero(
        (solution > 0) | (np.arange(external_weights.shape[1]) == 0)
    )
    arrays = [
        block_states.take(rows),
        states.take(len(block_states) + columns),
        solution[rows, columns],
    ]
    return pa.table(arrays, names=["event_name", "next_name", "weight"])


def _substitute_solved_terms(terms: DataFrame, solved: DataFrame) -> DataFrame:
    """Substitute the ``solved`` terms for each matching ``next_name`` and combine like terms."""
    substitutions = solved.groupBy(F.col("event_name").alias("next_name")).agg(
        F.collect_list(F.struct(F.col("next_name").alias("name"), "weight")).alias(
            "onward"
        )
    )
    identity_sql = "array(named_struct('name', next_name, 'weight', 1D))"
    return (
        lookup_join(terms, substitutions, ["next_name"])
        .selectExpr(
            "event_name", "weight", f"explode(coalesce(onward, {identity_sql})) AS step"
        )
        .groupBy("event_name", F.col("step.name").alias("next_name"))
        .agg(F.sum(F.col("weight") * F.col("step.weight")).alias("weight"))
    )
