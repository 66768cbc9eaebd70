"""Solve the fixed-point equation ``value = base + weights @ value`` over the zones."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.literals import array_literal
from meterlake.sources.scratch import cached, materialize

_TOLERANCE = 1e-12
_STEPS_PER_RESTART = 50
_MAX_RESTARTS = 200


def solve_fixed_point(zones: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a ``value`` column: each zone's ``base`` plus the weighted sum of its inputs' values.

    ``zones`` has a ``location_id`` and a non-negative ``base``. ``weights`` has the columns
    ``location_id``, ``input_id`` and ``weight``, and must define a contraction mapping.

    As in MLlib's solvers, the matrix stays distributed and each matrix-vector product is one job.
    Only vectors with one element per zone pass between the driver and executors. GMRES needs about
    a fifth as many products as fixed-point iteration.
    """
    zones = materialize(
        zones.withColumn(
            "slot", F.row_number().over(Window.orderBy("location_id")) - 1
        ),
        "zones",
    )
    inputs = (
        weights.join(zones.selectExpr("location_id AS input_id", "slot"), "input_id")
        .groupBy("location_id")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("inputs"))
    )
    matrix = materialize(zones.join(inputs, "location_id", "left"), "zone_inputs")

    def multiply(vector: np.ndarray) -> DataFrame:
        weighted_sum = "aggregate(inputs, 0D, (sum, input) -> sum + input.weight * vector[input.slot])"
        return matrix.withColumn("vector", array_literal(vector)).withColumn(
            "product", F.expr(f"coalesce({weighted_sum}, 0D)")
        )

    def to_vector(df: DataFrame, column: str) -> np.ndarray:
        return np.array(
            [value for _, value in sorted(df.select("slot", column).collect())]
        )

    with cached(matrix):
        solution = _gmres(
            lambda vector: to_vector(multiply(vector), "product"),
            to_vector(matrix, "base"),
        )
    # A final fixed-point iteration ensures that zones with no inputs get exactly their base value.
    return (
        multiply(solution.clip(min=0))
        .withColumn("value", F.expr("base + product"))
        .drop("slot", "inputs", "vector", "product")
    )


def _gmres(matvec: Callable[[np.ndarray], np.ndarray], base: np.ndarray) -> np.ndarray:
    """Run restarted GMRES (Saad and Schultz, 1986) until each zone's residual is within tolerance."""
    solution, residual = np.zeros_like(base), base
    for _ in range(_MAX_RESTARTS):
        unconverged = np.abs(residual) > 100 * _TOLERANCE * np.maximum(
            np.abs(solution), 1
        )
        if not unconverged.any():
            return solution
        residual = np.where(unconverged, residual, 0)
        krylov_basis = np.empty((0, len(base)))
        basis_images = np.empty((0, len(base)))
        inner_residual = direction = residual
        while len(krylov_basis) < _STEPS_PER_RESTART and (
            np.abs(inner_residual).max() > _TOLERANCE * np.abs(residual).max()
        ):
            direction = np.linalg.qr(np.vstack([krylov_basis, direction]).T).Q[:, -1]
            krylov_basis = np.vstack([krylov_basis, direction])
            direction = direction - matvec(direction)
            basis_images = np.vstack([basis_images, direction])
            coefficients = np.linalg.lstsq(basis_images.T, residual)[0]
            inner_residual = residual - coefficients @ basis_images
        solution = solution + coefficients @ krylov_basis
        residual = base + matvec(solution) - solution
    raise ArithmeticError("the zone values did not converge")
