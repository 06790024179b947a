"""Numerical solver for the exponent in power-method margin removal, which has no closed form."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fairline.functions.columns import ColumnOrName

MAX_STEPS = 100

# Newton's method converges quadratically, so it is safe to stop after a relative step this small.
CONVERGENCE_TOLERANCE = 1e-9


def power_exponent(prices: ColumnOrName) -> Column:
    """Solve for ``k`` such that ``(1 / price) ** k`` sums to 1 over an array's prices above 1.

    Returns null unless there are at least two such prices. The log of the sum is convex and
    decreasing in ``k``, so Newton's method converges monotonically from 0 without overshooting.
    """

    # A nested function is serialized by value, so executors do not need to import this package.
    @arrow_udf("double")
    def solve(price_arrays: pa.Array) -> pa.Array:
        num_rows = len(price_arrays)
        odds = price_arrays.flatten().to_numpy(zero_copy_only=False)
        row_ids = np.repeat(
            np.arange(num_rows), price_arrays.value_lengths().fill_null(0)
        )[odds > 1]
        log_odds = np.log(odds[odds > 1])
        solvable = np.bincount(row_ids, minlength=num_rows) >= 2
        exponent = np.zeros(num_rows)
        for _ in range(MAX_STEPS):
            powers = np.exp(-exponent[row_ids] * log_odds)
            total = np.bincount(row_ids, powers, num_rows)[solvable]
            step = (
                np.log(total)
                * total
                / np.bincount(row_ids, powers * log_odds, num_rows)[solvable]
            )
            exponent[solvable] += step
            if np.all(step <= CONVERGENCE_TOLERANCE * exponent[solvable]):
                return pa.array(exponent, mask=~solvable)
        raise RuntimeError(f"the exponent did not settle in {MAX_STEPS} steps")

    return solve(prices)
