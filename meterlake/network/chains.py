"""Resolve predecessor links between trips into complete shifts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from meterlake.sources.scratch import materialize

_NULL_ID = -1
_CHAIN_SCHEMA = "trip_id bigint, earlier_id bigint, shift_id bigint, position bigint"


def resolve_chains(trips: DataFrame) -> DataFrame:
    """Assign each ``trip_id`` its chain's ``shift_id`` and its 1-based ``position`` in the chain.

    The first trip in a chain holds the ``shift_id``; the rest reference their predecessor through
    ``earlier_id``. Pointer jumping doubles each pointer's span per iteration. It runs first within
    each ``block``, which must fit in memory, and then across blocks using self-joins. The joins
    only rewrite trips that have not yet been resolved to the head of their chain.
    """

    def resolve_block(block: pd.DataFrame) -> pd.DataFrame:
        trip_ids, parent_ids, shift_ids, positions = (
            block.drop(columns="block").to_numpy(copy=True).T
        )
        parent_idx = pd.Index(trip_ids).get_indexer(parent_ids)
        while len(active_idx := np.flatnonzero(parent_idx >= 0)):
            target_idx = parent_idx[active_idx]
            positions[active_idx] += positions[target_idx]
            for column in (parent_ids, shift_ids, parent_idx):
                column[active_idx] = column[target_idx]
        return pd.DataFrame(
            np.column_stack([trip_ids, parent_ids, shift_ids, positions])
        )

    chains = materialize(
        trips.selectExpr("trip_id", "earlier_id", "shift_id", "1L AS position", "block")
        .fillna(_NULL_ID)
        .groupBy("block")
        .applyInPandas(resolve_block, _CHAIN_SCHEMA),
        "chains",
    )
    updated = chains
    while not (unresolved := updated.where(f"earlier_id <> {_NULL_ID}")).isEmpty():
        targets = chains.toDF("earlier_id", "next_target", "target_shift", "skipped")
        advanced = unresolved.join(targets, "earlier_id").selectExpr(
            "trip_id", "next_target", "target_shift", "position + skipped"
        )
        updated = materialize(advanced.toDF(*chains.columns), "chains")
        chains = chains.where(f"earlier_id = {_NULL_ID}").union(updated)
    return chains.drop("earlier_id")
