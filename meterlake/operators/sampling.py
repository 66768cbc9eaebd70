"""Weighted sampling of trips, stratified by pickup zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.numbering import number_duplicates
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.sources.scratch import materialize

_HASH_COLUMNS = (
    PICKUP,
    DROPOFF,
    "dolocationid",
    "payment_type",
    "fare_amount",
    "total_amount",
)


def stratified_sample(
    silver: DataFrame,
    one_in: int = 100,
    seed: int = 0,
    margin: float = 8,
    row_id: str | None = None,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each zone's n trips, with weights that sum to n.

    Each trip gets a hash (``ticket``) of its content, the seed and an id that distinguishes
    duplicates, and the lowest hashes per zone are selected. If a ``row_id`` column supplies that
    id, such as the row's index in its file, rows are hashed and filtered during the scan. Otherwise
    duplicates are numbered, which shuffles every trip but makes the sample independent of the
    storage layout.

    This avoids a full sort per zone (Meng, 2013). A hash value predicts its rank to within a few
    standard deviations, so only rows within ``margin`` standard deviations of the quota are sorted.
    The counts are validated, and if the margin was too narrow, sampling retries with a wider one.
    """
    key_cols = (*_HASH_COLUMNS, "copy")
    quotas = materialize(
        silver.groupBy("pulocationid")
        .agg(F.count("*").alias("zone_trips"))
        .withColumn("quota", F.expr(f"(zone_trips + {one_in - 1}) DIV {one_in}")),
        "quotas",
    )
    z_score = "((ticket / power(2, 64) + 0.5) * zone_trips - quota) / sqrt(quota + 1)"
    if row_id:
        trips = silver.select(
            "pulocationid", *_HASH_COLUMNS, F.col(row_id).alias("copy")
        )
    else:
        trips = number_duplicates(silver.select("pulocationid", *_HASH_COLUMNS))
    candidates = materialize(
        trips.withColumn("ticket", F.xxhash64(F.lit(seed), "pulocationid", *key_cols))
        .join(quotas, "pulocationid")
        .filter(f"{z_score} <= {margin}")
        .withColumn("sure", F.expr(f"{z_score} < -{margin}")),
        "entries",
    )

    candidate_counts = candidates.groupBy("pulocationid").agg(
        F.expr("max(quota) - count_if(sure) AS places_left"),
        F.expr("count_if(NOT sure) AS waiting"),
    )
    feasible_zones = candidate_counts.filter("places_left BETWEEN 0 AND waiting")
    if not quotas.join(feasible_zones, "pulocationid", "anti").isEmpty():
        return stratified_sample(silver, one_in, seed, 2 * margin + 1)

    rank_window = Window.partitionBy("pulocationid").orderBy("ticket", *key_cols)
    selected_by_rank = (
        candidates.filter("NOT sure")
        .withColumn("place", F.row_number().over(rank_window))
        .join(candidate_counts, "pulocationid")
        .filter("place <= places_left")
    )
    return (
        candidates.filter("sure")
        .union(selected_by_rank.select(candidates.columns))
        .selectExpr(
            "pulocationid", "zone_trips", "zone_trips / quota AS weight", *_HASH_COLUMNS
        )
    )
