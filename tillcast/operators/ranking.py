"""Consecutive row numbering in sort order, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.scratch import checkpointed
from tillcast.sources.tables import create_small_df


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    within: str | None = None,
    start: int = 0,
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`, ordered by `order_by`.

    `within` names a low-cardinality string column; numbering restarts for each of its values. Rows are
    range-partitioned, sorted and numbered within each partition. Only per-partition counts and start positions
    are collected to the driver, to convert those numbers into global ranks.
    """
    group = F.col(within) if within else F.lit("")
    sorted_df = checkpointed(
        df.orderBy(group, *order_by).withColumns(
            {
                "_group": group,
                "_part": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_group", "_part")
        .agg(F.min("_position"), F.count("*"))
        .collect()
    )
    next_rank, offsets = {}, []
    for group_name, partition_id, first_position, n_rows in sorted(partition_stats):
        rank = next_rank.get(group_name, start)
        offsets.append((group_name, partition_id, rank - first_position))
        next_rank[group_name] = rank + n_rows
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_group string, _part int, _shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), ["_group", "_part"]).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )
