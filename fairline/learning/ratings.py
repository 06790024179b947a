"""Team ratings from closing odds, adjusted for the strength of opponents.

A match's *edge* is the log ratio of the home win probability to the away win probability. A sport's
ratings minimize the squared errors between edges and rating differences, plus an L2 penalty on the
ratings. This gives one sparse linear system per sport, with one equation per team:

    (1 + matches) * rating - sum of the opponents' ratings = sum of the team's edges

It is solved by conjugate gradients with a Jacobi (diagonal) preconditioner. Sports within a size
limit are solved in parallel, each within one task. Larger ones use a distributed version of the
same method, with one join per iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fairline.functions.names import team_key
from fairline.operators.ranking import union_by_name
from fairline.session import materialize

TEAM_KEYS = ("sport_key", "team_key")

# Maximum number of pairings, counting both directions, for a sport to be solved in a single task.
PAIRINGS_PER_TASK = 500_000

# Convergence threshold on the largest absolute residual, which also bounds each rating's error.
SOLVER_TOLERANCE = 1e-11
MAX_STEPS = 10_000


def team_ratings(
    closing_lines: DataFrame, pairings_per_task: int = PAIRINGS_PER_TASK
) -> DataFrame:
    """Compute each team's ``strength``: its odds of beating an average team in its sport."""
    pairings = materialize(_aggregate_pairings(closing_lines))
    large_sports = (
        pairings.groupBy("sport_key").count().where(col("count") > pairings_per_task)
    )
    if large_sports.isEmpty():
        ratings = _solve_per_task(pairings)
    else:
        ratings = _solve_per_task(
            pairings.join(large_sports, "sport_key", "left_anti")
        ).unionByName(
            _solve_with_joins(pairings.join(large_sports, "sport_key", "left_semi"))
        )
    return ratings.selectExpr(*TEAM_KEYS, "matches", "exp(rating) AS strength")


def _aggregate_pairings(closing_lines: DataFrame) -> DataFrame:
    """Aggregate the number of ``matches`` and the team's total ``edge`` per team and opponent."""
    with_team_keys = closing_lines.withColumns(
        {"home": team_key("home_team"), "away": team_key("away_team")}
    )
    return (
        with_team_keys.where("home != away")
        .groupBy("event_id", "sport_key", "home", "away")
        .agg(expr("avg(ln(home_prob / away_prob)) AS edge"))
        .selectExpr(
            "sport_key",
            "stack(2, home, away, edge, away, home, -edge) AS (team_key, opponent, edge)",
        )
        .groupBy(*TEAM_KEYS, "opponent")
        .agg(count("*").alias("matches"), F.sum("edge").alias("edge"))
    )


def _solve_per_task(pairings: DataFrame) -> DataFrame:
    # A nested function is pickled by value, so executors do not need to import this package.
    def solve(sport_pdf: pd.DataFrame) -> pd.DataFrame:
        team_idx, names = pd.factorize(sport_pdf["team_key"], sort=True)
        opponent_idx = names.get_indexer(sport_pdf["opponent"])
        match_counts = sport_pdf["matches"].to_numpy()
        diagonal = 1 + np.bincount(team_idx, match_counts)
        rating = np.zeros(len(names))
        residual = np.bincount(team_idx, sport_pdf["edge"])
        direction, rho = np.zeros(len(names)), 1.0
        for _ in range(MAX_STEPS):
            if np.abs(residual).max() <= SOLVER_TOLERANCE:
                solution = {
                    "team_key": names,
                    "matches": diagonal.astype(int) - 1,
                    "rating": rating,
                }
                return pd.DataFrame(
                    {"sport_key": sport_pdf["sport_key"].iloc[0], **solution}
                )
            prev_rho = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
            matvec = diagonal * direction - np.bincount(
                team_idx, match_counts * direction[opponent_idx]
            )
            step_size = rho / (direction @ matvec)
            rating = rating + step_size * direction
            residual = residual - step_size * matvec
        raise ArithmeticError(f"the ratings did not settle in {MAX_STEPS} steps")

    schema = "sport_key STRING, team_key STRING, matches BIGINT, rating DOUBLE"
    return pairings.groupBy("sport_key").applyInPandas(solve, schema)


def _solve_with_joins(pairings: DataFrame) -> DataFrame:
    """Solve all given sports as one system, collecting only a few aggregates to the driver."""
    pairings = materialize(pairings)
    teams = materialize(
        pairings.groupBy(*TEAM_KEYS)
        .agg(F.sum("matches").alias("matches"), F.sum("edge").alias("residual"))
        .selectExpr("*", "0D AS rating", "0D AS direction")
    )
    preconditioned_residual = expr("residual / (1 + matches)")
    rho = 1.0
    for _ in range(MAX_STEPS):
        residual_stats = teams.agg(
            F.max(F.abs("residual")), F.sum(preconditioned_residual * col("residual"))
        )
        prev_rho = rho
        max_residual, rho = residual_stats.first()
        if max_residual <= SOLVER_TOLERANCE:
            return teams.select(*TEAM_KEYS, "matches", "rating")
        teams = teams.withColumn(
            "direction", preconditioned_residual + rho / prev_rho * col("direction")
        )
        teams = materialize(_with_matvec_product(teams, pairings))
        step_size = rho / teams.selectExpr("sum(direction * effect)").first()[0]
        teams = teams.withColumns(
            {
                "rating": col("rating") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("effect"),
            }
        )
    raise ArithmeticError(f"the ratings did not settle in {MAX_STEPS} steps")


def _with_matvec_product(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    """Set ``effect`` to the product of the system matrix and the ``direction`` vector."""
    opponents = teams.selectExpr("sport_key", "team_key AS opponent", "direction")
    off_diagonal = pairings.join(opponents, ["sport_key", "opponent"])
    terms = [
        teams.withColumn("effect", expr("(1 + matches) * direction")),
        off_diagonal.selectExpr(*TEAM_KEYS, "-matches * direction AS effect"),
    ]
    passthrough_aggs = (
        F.max(col_name).alias(col_name)
        for col_name in ("matches", "residual", "rating", "direction")
    )
    return (
        union_by_name(terms)
        .groupBy(*TEAM_KEYS)
        .agg(*passthrough_aggs, F.sum("effect").alias("effect"))
    )
