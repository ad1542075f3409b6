"""Compute the eventual conversion (absorption) probability for every state of a Markov chain of any size.

Each iteration is a join and a sum. Tracking the unabsorbed probability mass gives lower and upper bounds on the
result, so convergence is decided by an error bound rather than a heuristic. Whenever half of the states have
converged, they are eliminated from the chain and iteration continues on the rest. Cycles can delay convergence of a
few states for thousands of steps; if iteration stalls on a small enough set, their linear system is solved directly.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from spendlens.functions.shapes import alias_columns
from spendlens.operators.scaling.joins import join_lookup, with_group_totals
from spendlens.session import (
    checkpoint_df,
    register_module_by_value,
    materialize_to_parquet,
)

register_module_by_value(__name__)

# Maximum number of states to solve in a single task (an 18 MB matrix).
MAX_DIRECT_STATES = 1_500
# Convergence tolerance per state. Error accumulates over at most log2(states) elimination rounds.
RELATIVE_ERROR = 2e-5
STEPS_PER_CHECKPOINT = 3
STALL_THRESHOLD_STEPS = 30

# Probability mass per state: converted so far, unabsorbed, converted in the last step, and absorbed in the last step.
_PROGRESS_COLUMNS = ("converted", "under_way", "just_converted", "just_ended")


def compute_absorption_probabilities(
    moves: DataFrame, max_direct_states: int = MAX_DIRECT_STATES
) -> DataFrame:
    """Return the conversion ``probability`` per ``state``, given the checkpointed output of ``count_transitions``."""
    # Drop self-loops: they affect the time to absorption but not the outcome.
    moves = moves.where("next_state IS DISTINCT FROM state")
    converged_dfs = []
    num_states = moves.select("state").distinct().count()
    while True:
        estimates, num_unconverged = _iterate(moves, num_states // 2, max_direct_states)
        converged_dfs.append(estimates.where("probability IS NOT NULL"))
        if not num_unconverged:
            return reduce(lambda acc, df: acc.unionByName(df), converged_dfs)
        moves = materialize_to_parquet(_unconverged_transitions(moves, estimates))
        if num_unconverged > num_states // 2:
            return reduce(
                lambda acc, df: acc.unionByName(df),
                converged_dfs,
                _solve_directly(moves),
            )
        num_states = num_unconverged


def _iterate(
    moves: DataFrame, max_unconverged: int, max_stalled: int
) -> tuple[DataFrame, int]:
    """Iterate until at most ``max_unconverged`` states remain, or convergence stalls on at most ``max_stalled``.

    Return the estimates, with a null ``probability`` for unconverged states, and the number of unconverged states.
    """
    edges = checkpoint_df(
        with_group_totals(moves, ["state"], departures=F.sum("moves")).selectExpr(
            "state",
            "next_state",
            "moves / departures AS chance",
            "conversions / moves AS converting",
        )
    )
    initial_progress = edges.selectExpr(
        "state",
        "0D AS converted",
        "1D AS under_way",
        "0D AS just_converted",
        "0D AS just_ended",
    )
    progress = _step(edges, initial_progress.distinct(), first=True)
    prev_num_converting = None
    for num_steps in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            progress = _step(edges, progress)
        progress = checkpoint_df(progress)

        # Later steps are non-negative linear combinations of this one, so its min and max rates bound all future rates.
        rate = try_divide("just_converted", "just_ended")
        min_rate, max_rate, num_converting = progress.agg(
            coalesce(F.min(rate), lit(0.0)),
            coalesce(F.max(rate), lit(1.0)),
            expr("count_if(converted > 0)"),
        ).first()
        converted = col("converted")
        unabsorbed = col("under_way")
        error = unabsorbed * ((max_rate - min_rate) / 2)
        lower_bound = converted + unabsorbed * min_rate
        # Once the set of states that can reach a conversion stops growing, the remaining states can never convert.
        cannot_convert = (converted == 0) & lit(num_converting == prev_num_converting)
        probability = when(cannot_convert, 0.0).when(
            error <= lower_bound * RELATIVE_ERROR, lower_bound + error
        )
        estimates = progress.select("state", probability.alias("probability"))
        num_unconverged = estimates.where("probability IS NULL").count()
        if num_unconverged <= max_unconverged or (
            num_steps >= STALL_THRESHOLD_STEPS and num_unconverged <= max_stalled
        ):
            break
        prev_num_converting = num_converting
    return estimates, num_unconverged


def _step(edges: DataFrame, progress: DataFrame, first: bool = False) -> DataFrame:
    """Advance by one transition. Terminal edges (null ``next_state``) count as newly absorbed in the first step only."""
    conversion_rate = col("converting")
    terminal_values = {
        "converted": conversion_rate,
        "under_way": lit(0.0),
        "just_converted": conversion_rate if first else lit(0.0),
        "just_ended": lit(1.0 if first else 0.0),
    }
    return (
        join_lookup(
            edges, progress.withColumnRenamed("state", "next_state"), ["next_state"]
        )
        .groupBy("state")
        .agg(
            *(
                F.sum(col("chance") * coalesce(name, terminal_values[name])).alias(name)
                for name in _PROGRESS_COLUMNS
            )
        )
    )


def _unconverged_transitions(moves: DataFrame, estimates: DataFrame) -> DataFrame:
    """Eliminate converged states, making transitions into them terminal with a known conversion probability."""
    from_unconverged = moves.join(
        estimates.where("probability IS NULL"), "state", "left_semi"
    )
    next_probability = col("probability")
    return (
        join_lookup(
            from_unconverged,
            estimates.withColumnRenamed("state", "next_state"),
            ["next_state"],
        )
        .groupBy(
            "state",
            when(next_probability.isNull(), col("next_state")).alias("next_state"),
        )
        .agg(
            *alias_columns(
                moves=F.sum("moves"),
                conversions=F.sum(
                    coalesce(col("moves") * next_probability, "conversions")
                ),
            )
        )
    )


def _solve_directly(moves: DataFrame) -> DataFrame:
    transitions = moves.select("state", "next_state", "moves", "conversions")
    return transitions.groupBy().applyInPandas(
        _solve_balance_equations, "state string, probability double"
    )


def _solve_balance_equations(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve ``departures * p = conversions + moves @ p``. Every path terminates, so the system is nonsingular."""
    totals = moves.groupby("state")[["moves", "conversions"]].sum()
    states = totals.index
    non_terminal = moves.dropna(subset="next_state")
    coefficients = np.diag(totals["moves"].to_numpy(float))
    coefficients[
        states.get_indexer(non_terminal["state"]),
        states.get_indexer(non_terminal["next_state"]),
    ] -= non_terminal["moves"].to_numpy()
    probabilities = np.linalg.solve(coefficients, totals["conversions"].to_numpy(float))
    return pd.DataFrame({"state": states, "probability": probabilities})
