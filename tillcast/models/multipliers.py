"""An interpretable baseline: sales as a base value times store, weekday, week and promotion multipliers.

The model is fitted by least squares on log sales, in one pass over the history. There is one fixed effect per store,
but given the few effects shared by all stores, each is simply that store's mean residual. Partialling them out (the
Frisch-Waugh-Lovell theorem) leaves a system of about sixty equations, which is solved directly.

The cardinality of `promo` is unbounded, so that system includes only its most frequent values. The remaining effects
stay in a DataFrame and are estimated by conjugate gradients on the residuals of the direct solution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import iso_week, weekday
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.joins import join_lookup
from tillcast.sources.scratch import Workspace, stored
from tillcast.sources.tables import create_small_df

SHARED_FACTORS = ("weekday", "week", "promo")
DIRECT_PROMO_LEVELS = 32
# The solver converges when the absolute mean residual of every promo value is below this, in log sales.
TOLERANCE = 1e-9
# The conjugate gradient residual can rise temporarily. Fail after this many consecutive steps without improvement.
STALLED_STEPS = 25
_MULTIPLIERS_SCHEMA = "factor string, level_no bigint, n_rows bigint, multiplier double"
_EFFECTS_SCHEMA = "factor string, level_no bigint, n_rows bigint, effect double"

Level = tuple[str, int]


def fit_multipliers(history: DataFrame) -> DataFrame:
    """Return one row per factor level, plus the base. Each factor's log multipliers have a row-weighted mean of 0."""
    spark = history.sparkSession
    sums = stored(_aggregate_by_level(history), "level-sums")
    promo_counts = (
        sums.where(_is_shared_cell())
        .groupBy("promo")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    top_promos = [
        row.promo
        for row in promo_counts.orderBy(F.desc("n_rows"), "promo").take(
            DIRECT_PROMO_LEVELS + 1
        )
    ]
    if not top_promos:
        return create_small_df(spark, [("base", 0, 0, None)], _MULTIPLIERS_SCHEMA)
    system = _DirectSystem.of(sums, top_promos[:DIRECT_PROMO_LEVELS])
    cells = sums.where(F.col("promo").isNotNull())
    rare_effects = create_small_df(spark, [], _EFFECTS_SCHEMA)
    if len(top_promos) > DIRECT_PROMO_LEVELS:
        rare_df = _solve_rare_promo_effects(system, cells, promo_counts)
        cells = _adjust_label_sums(
            cells,
            rare_df.select("promo", (-F.col("effect")).alias("value")),
            F.col("label_sum"),
        )
        rare_effects = rare_df.select(F.lit("promo"), "promo", "n_rows", "effect")

    shared_effects, store_effects = system.solve(cells)
    shared_rows = [
        (*level, *stats)
        for level, *stats in zip(system.levels, system.n_rows, shared_effects)
    ]
    store_effects = store_effects.select(F.lit("store"), "store_id", "n_rows", "effect")
    effects = (
        create_small_df(spark, shared_rows, _EFFECTS_SCHEMA)
        .union(rare_effects)
        .union(store_effects)
    )
    effect = F.col("effect")
    means = dict(
        effects.groupBy("factor")
        .agg(F.sum(F.col("n_rows") * effect) / F.sum("n_rows"))
        .collect()
    )
    factor_mean = F.map_from_arrays(F.lit(list(means)), F.lit(list(means.values())))[
        F.col("factor")
    ]
    n_rows = sum(
        n for (factor, _), n in zip(system.levels, system.n_rows) if factor == "weekday"
    )
    base_df = create_small_df(
        spark, [("base", 0, n_rows, exp(sum(means.values())))], _MULTIPLIERS_SCHEMA
    )
    return base_df.union(effects.withColumn("effect", F.exp(effect - factor_mean)))


def _aggregate_by_level(history: DataFrame) -> DataFrame:
    """Count rows and sum log sales per store and shared level, and per combination of shared levels (null store).

    Output rows with a non-null `promo` are the cells. They cover the history twice: by store, and by weekday and week.
    """
    sale_date = F.col("sale_date")
    df = filter_selling_days(history).dropna(subset=["store_id", "sale_date", "promo"])
    df = df.withColumns(
        {
            "weekday": weekday(sale_date),
            "week": iso_week(sale_date),
            "label": F.ln(LABEL_COLUMN),
        }
    )
    grouping_sets = [
        list(SHARED_FACTORS),
        *[["store_id", factor] for factor in SHARED_FACTORS],
    ]
    return df.groupingSets(grouping_sets, "store_id", *SHARED_FACTORS).agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("label_sum")
    )


def _is_shared_cell() -> Column:
    return F.col("store_id").isNull()


@dataclass(frozen=True)
class _DirectSystem:
    """A precomputed least-squares system for the store effects and `levels`, reusable with any cell label sums.

    `per_store` holds each store's row count, plus its levels' indices in `levels` (`positions`) and row `counts`.
    """

    levels: list[Level]
    n_rows: list[int]
    per_store: DataFrame
    inverse: np.ndarray

    @classmethod
    def of(cls, sums: DataFrame, top_promos: list[int]) -> "_DirectSystem":
        sums = sums.withColumn(
            "promo", F.when(F.col("promo").isin(top_promos), F.col("promo"))
        )
        groups = (
            sums.where(_is_shared_cell())
            .groupBy(*SHARED_FACTORS)
            .agg(F.sum("n_rows").alias("n_rows"))
            .collect()
        )
        levels_by_group = [
            [
                (factor, row[factor])
                for factor in SHARED_FACTORS
                if row[factor] is not None
            ]
            for row in groups
        ]
        levels = sorted(
            {level for group_levels in levels_by_group for level in group_levels}
        )
        gram = np.zeros((len(levels), len(levels)))
        for row, group_levels in zip(groups, levels_by_group):
            indices = [levels.index(level) for level in group_levels]
            gram[np.ix_(indices, indices)] += row.n_rows
        per_store = stored(
            sums.where(~_is_shared_cell())
            .withColumn("at", F.explode(_level_indices(levels)))
            .groupBy("store_id")
            .agg(
                F.sum(F.when(F.col("weekday").isNotNull(), F.col("n_rows"))).alias(
                    "n_rows"
                ),
                F.collect_list(F.struct("at", "n_rows")).alias("levels"),
            )
            .selectExpr(
                "store_id",
                "n_rows",
                "levels.at AS positions",
                "levels.n_rows AS counts",
            ),
            "store-levels",
        )
        inverse = _pseudo_inverse(
            gram - _compute_store_correction(per_store, len(levels)), gram.diagonal()
        )
        return cls(levels, gram.diagonal().astype(int).tolist(), per_store, inverse)

    def solve(self, cells: DataFrame) -> tuple[list[float], DataFrame]:
        """Return the effect of each level and a DataFrame with each store's `effect`."""
        totals = (
            cells.where(~_is_shared_cell())
            .groupBy("store_id")
            .agg(F.sum("label_sum").alias("label_sum"))
        )
        stores = self.per_store.join(totals, "store_id")
        store_correction = stores.select(
            "*", F.inline(F.arrays_zip("positions", "counts")).alias("at", "n")
        ).select("at", -F.col("n") * F.col("label_sum") / F.col("n_rows"))
        by_level = cells.where(_is_shared_cell()).select(
            F.explode(_level_indices(self.levels)).alias("at"), "label_sum"
        )
        rhs = sorted(
            by_level.union(store_correction).groupBy("at").sum("label_sum").collect()
        )
        shared_effects = (self.inverse @ np.array([value for _, value in rhs])).tolist()
        fitted_sum = _array_sum(
            F.zip_with(
                "positions", "counts", lambda idx, n: n * F.lit(shared_effects)[idx]
            )
        )
        return shared_effects, stores.withColumn(
            "effect", (F.col("label_sum") - fitted_sum) / F.col("n_rows")
        )

    def unexplained(self, cells: DataFrame) -> DataFrame:
        """Return the sum of residuals, as `rest`, for each `promo` value not included in the system."""
        shared_effects, stores = self.solve(cells)
        rare_df = cells.where(
            ~F.col("promo").isin(
                [level_no for factor, level_no in self.levels if factor == "promo"]
            )
        )
        rare_df = join_lookup(
            rare_df,
            stored(stores.select("store_id", "effect"), "store-effects"),
            ["store_id"],
            "left",
        )
        effect_sum = _array_sum(
            F.transform(
                _level_indices(self.levels), lambda idx: F.lit(shared_effects)[idx]
            )
        )
        mean_label = F.col("label_sum") / F.col("n_rows")
        mean_residual = F.when(_is_shared_cell(), mean_label - effect_sum).otherwise(
            -F.col("effect")
        )
        return rare_df.groupBy("promo").agg(
            F.sum(F.col("n_rows") * mean_residual).alias("rest")
        )


def _solve_rare_promo_effects(
    system: _DirectSystem, cells: DataFrame, promo_counts: DataFrame
) -> DataFrame:
    """Estimate the rare promo effects by conjugate gradients, preconditioned by each value's row count.

    The solver state is a DataFrame; only its aggregates are collected. Rounding error can keep the residual above the
    tolerance indefinitely, so the job fails once it stops decreasing.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    mean_residual = F.col("residual") / F.col("n_rows")
    with Workspace(cells.sparkSession) as workspace:
        state = stored(
            promo_counts.join(system.unexplained(cells), "promo"), "promo-effects"
        )
        state = state.withColumnRenamed("rest", "residual").withColumns(
            {"effect": F.lit(0.0), "direction": F.lit(0.0)}
        )
        sq_norms = [np.inf]
        while len(sq_norms) - np.nanargmin(sq_norms) <= STALLED_STEPS:
            sq_norm, max_error = state.agg(
                F.sum(residual * mean_residual), F.max(F.abs(mean_residual))
            ).first()
            if max_error < TOLERANCE:
                return workspace.keep(state)
            state = state.withColumn(
                "direction", mean_residual + sq_norm / sq_norms[-1] * direction
            )
            direction_cells = _adjust_label_sums(
                cells, state.select("promo", direction.alias("value")), F.lit(0.0)
            )
            state = stored(
                state.join(system.unexplained(direction_cells), "promo"),
                "promo-effects",
            )
            workspace.sweep(state)
            if (
                not (
                    curvature := state.agg(F.sum(direction * F.col("rest"))).first()[0]
                )
                > 0
            ):
                break
            step = sq_norm / curvature
            updates = {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * F.col("rest"),
            }
            state = state.withColumns(updates).drop("rest")
            sq_norms.append(sq_norm)
    raise ArithmeticError(
        f"the effects of the rare promo values have stopped improving, {max_error:.3g} off in log sales"
    )


def _adjust_label_sums(
    cells: DataFrame, offsets: DataFrame, label_sum: Column
) -> DataFrame:
    """Set each cell's `label_sum` to the given expression plus its row count times its promo's `value`."""
    adjustment = F.col("n_rows") * F.coalesce("value", F.lit(0.0))
    return (
        join_lookup(cells, offsets, ["promo"], "left")
        .withColumn("label_sum", label_sum + adjustment)
        .drop("value")
    )


def _level_indices(levels: list[Level]) -> Column:
    """Return the indices of a row's factor levels in `levels`, skipping any that are not listed."""
    level_keys = F.split(
        F.lit(" ".join(f"{factor}={level_no}" for factor, level_no in levels)), " "
    )
    row_keys = [F.concat(F.lit(f"{factor}="), factor) for factor in SHARED_FACTORS]
    indices = [F.array_position(level_keys, key).cast("int") - 1 for key in row_keys]
    return F.filter(F.array(*indices), lambda idx: idx >= 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _compute_store_correction(per_store: DataFrame, n_levels: int) -> np.ndarray:
    """Compute the part of the normal equations absorbed by the store effects, pre-aggregating in each partition."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        correction = np.zeros((n_levels, n_levels))
        for batch in batches:
            counts = np.zeros((len(batch), n_levels))
            store_indices = np.repeat(
                np.arange(len(batch)), batch["positions"].map(len)
            )
            counts[store_indices, np.concatenate(batch["positions"].values)] = (
                np.concatenate(batch["counts"].values)
            )
            correction += (counts / batch["n_rows"].to_numpy()[:, None]).T @ counts
        yield pd.DataFrame(
            {"entry": np.arange(correction.size), "value": correction.ravel()}
        )

    entries = (
        per_store.mapInPandas(aggregate_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
    )
    return np.array([value for _, value in sorted(entries.collect())]).reshape(
        n_levels, n_levels
    )


def _pseudo_inverse(gram: np.ndarray, level_counts: np.ndarray) -> np.ndarray:
    """Pseudo-invert the singular Gram matrix. Scaling by row count distinguishes rare levels from rounding error."""
    scale = 1 / np.sqrt(level_counts)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_nonzero = eigenvalues > 1e-10
    eigenvectors = scale[:, None] * eigenvectors[:, is_nonzero]
    return eigenvectors / eigenvalues[is_nonzero] @ eigenvectors.T
