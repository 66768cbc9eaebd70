"""Run per-date planning in parallel using a broadcast zone-to-zone travel time matrix."""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.network.links import ZONE_PAIR_KEYS

# The matrix takes 128 MB at this limit. The default validation rules allow 263 zones (0.5 MB).
MAX_ZONES = 4096


def broadcast_travel_matrix(times: DataFrame, zones: DataFrame) -> Broadcast:
    """Broadcast the sorted ``location_id`` values and a matrix of the ``seconds`` between them.

    Pairs missing from ``times`` are set to infinity. The zone count is validated first.
    """
    endpoints = times.select(F.explode(F.array(*ZONE_PAIR_KEYS)))
    zone_rows = (
        zones.select("location_id").union(endpoints).distinct().take(MAX_ZONES + 1)
    )
    if len(zone_rows) > MAX_ZONES:
        raise ValueError(
            f"daily plans need a dense travel matrix of at most {MAX_ZONES} zones"
        )
    zone_ids = np.array(
        sorted(location_id for (location_id,) in zone_rows), dtype=np.int64
    )
    origins, destinations, seconds = map(
        np.array, times.select(*ZONE_PAIR_KEYS, "seconds").toArrow().columns
    )
    matrix = np.full((len(zone_ids), len(zone_ids)), np.inf)
    matrix[zone_ids.searchsorted(origins), zone_ids.searchsorted(destinations)] = (
        seconds
    )
    return times.sparkSession.sparkContext.broadcast((zone_ids, matrix))


def apply_plan_by_date(
    totals: DataFrame,
    plan_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    *helpers: Callable,
) -> DataFrame:
    """Apply ``plan_fn`` to the totals of each ``pickup_date``.

    The modules that define ``plan_fn`` and its ``helpers`` are pickled by value, so executors do
    not need this package installed.
    """
    for function in (plan_fn, *helpers):
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    # The input is small but compute-heavy, so AQE must not coalesce the partitions.
    num_partitions = max(31, totals.sparkSession.sparkContext.defaultParallelism)
    return (
        totals.withColumn("day_number", F.unix_date("pickup_date"))
        .repartitionById(num_partitions, "day_number")
        .groupBy("day_number")
        .applyInPandas(plan_fn, schema)
    )
