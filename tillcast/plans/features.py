"""The feature plan, which builds the training table from raw daily sales and store data.

Fitting scans the history once and aggregates it to a few rows per store. Fill values, average footfall and all
encodings are derived from those aggregates. All store-level features are then saved in one table, so applying
the plan is a scan, one join and a projection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.exceptions import InputError
from tillcast.functions.values import named
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.calendar import (
    CALENDAR_FEATURES,
    calendar_features,
    with_calendar_features,
)
from tillcast.operators.categories import CategoryTables, label_aggregates
from tillcast.operators.cleaning import clean_days
from tillcast.operators.columns import (
    align_columns,
    deduplicate_names,
    existing_columns,
    require_columns,
    require_parsable,
    unique,
)
from tillcast.operators.fills import (
    DAY_FILL_RULES,
    STORE_FILL_RULES,
    FillRules,
    add_tallies,
    apply_fills,
    fills_from_tally,
    fit_fills,
    tally,
)
from tillcast.operators.footfall import (
    FOOTFALL_SUM_COLUMNS,
    open_count,
    compute_store_footfall,
)
from tillcast.operators.joins import (
    KeyShares,
    join_stores_size_aware,
    join_stores,
    hot_keys_from_tally,
)
from tillcast.plans.encoding import (
    INDICATOR_CODES,
    ONE_HOT,
    EncodingPlan,
    FittedEncoding,
)
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import Workspace, stored, new_temp_folder
from tillcast.sources.tables import create_small_df, write_table

DEFAULT_ENCODING = EncodingPlan(
    one_hot=("store_type", "assortment", "promo_interval", "state_holiday"),
    frequency=("store_id",),
)
# Columns used only to derive features.
RAW_INPUTS = (
    "store_id",
    "sale_date",
    "is_open",
    "competition_open_since_month",
    "competition_open_since_year",
    "promo2_since_week",
    "promo2_since_year",
)
# Lineage columns added by the load, merge and split steps.
METADATA_COLUMNS = (
    "file_id",
    "line_no",
    "report_id",
    "received_at",
    "revision_id",
    "revised_at",
    "outcome",
    "side",
)


class Feature(NamedTuple):
    """A feature of kind 'label', 'number' or 'indicator' (a categorical column that expands to `width` indicators)."""

    name: str
    kind: str
    width: int = 1


@dataclass(frozen=True)
class FeaturePlan:
    """The columns to impute, encode and drop. Rules for missing columns are skipped; unlisted columns pass through."""

    day_fills: FillRules = DAY_FILL_RULES
    store_fills: FillRules = STORE_FILL_RULES
    encoding: EncodingPlan = DEFAULT_ENCODING
    dropped: Sequence[str] = RAW_INPUTS

    @classmethod
    def from_config(cls, config: dict) -> "FeaturePlan":
        """Build a plan from a JSON-style config. Omitted sections keep their defaults."""
        parsers = {
            "day_fills": lambda section: FillRules(**section),
            "store_fills": lambda section: FillRules(**section),
            "encoding": EncodingPlan.from_config,
        }
        return cls(
            **{key: parsers.get(key, tuple)(section) for key, section in config.items()}
        )

    def without(self, *columns: str) -> "FeaturePlan":
        """Return a copy of the plan that also excludes `columns` from the features."""
        return replace(self, dropped=(*self.dropped, *columns))

    def enrich_stores(self, history: DataFrame, stores: DataFrame) -> DataFrame:
        """Return stores that have training rows, imputed and with average footfall, without fitting any encoder."""
        stats_df, day_fills, stores, _ = _impute_history_and_stores(
            history, stores, replace(self, encoding=EncodingPlan())
        )
        return _enrich_stores(stores, stats_df, day_fills)

    def fit_stores(
        self, history: DataFrame, stores: DataFrame
    ) -> tuple[DataFrame, KeyShares]:
        """Return the enriched stores and, from the same scan, the hot keys that need skew handling in joins."""
        stats_df, day_fills, stores, _ = _impute_history_and_stores(
            history, stores, replace(self, encoding=EncodingPlan())
        )
        return _enrich_stores(stores, stats_df, day_fills), _find_hot_stores(stats_df)

    def fill_and_join(self, history: DataFrame, stores: DataFrame) -> DataFrame:
        """Impute and join the rows with sales and their stores. One scan yields both fill values and hot keys."""
        stats_df, day_fills, stores, _ = _impute_history_and_stores(
            history, stores, replace(self, encoding=EncodingPlan())
        )
        return join_stores(
            apply_fills(clean_days(history), day_fills),
            stores,
            _find_hot_stores(stats_df),
        )

    def fit(self, history: DataFrame, stores: DataFrame, path: str) -> "FittedFeatures":
        """Fit on the history, save the fitted state to `path` and return the reloaded state."""
        with Workspace(history.sparkSession):
            self._save_state(history, stores, path)
        return FittedFeatures.load(history.sparkSession, path)

    def _save_state(self, history: DataFrame, stores: DataFrame, path: str) -> None:
        spark = history.sparkSession
        stats_df, day_fills, stores, store_fills = _impute_history_and_stores(
            history, stores, self
        )
        encoding, hot_stores = run_concurrently(
            spark,
            lambda: self.encoding.fit(
                _with_store_columns(stats_df, stores), f"{path}/encoding"
            ),
            lambda: _find_hot_stores(stats_df),
        )
        enriched_df = _enrich_stores(stores, stats_df, day_fills)
        encoded_stores = write_table(
            encoding.with_lookups(enriched_df), f"{path}/stores", replace=True
        )

        excluded_cols = {*self.dropped, *METADATA_COLUMNS}
        required_cols = {*STORE_DAY_KEY, *encoding.plan.columns}
        joined_cols = [*history.columns, *enriched_df.columns]
        candidate_cols = unique(
            [*joined_cols, *calendar_features(joined_cols), *encoding.plan.outputs]
        )
        columns = [
            name
            for name in candidate_cols
            if name not in excluded_cols | encoding.plan.replaced
        ]
        state = {
            "plan": asdict(self),
            "day_fills": day_fills,
            "store_fills": store_fills,
            "day_inputs": [
                name
                for name in history.columns
                if name in required_cols or name not in excluded_cols
            ],
            "columns": columns,
            "layout": build_feature_layout(columns, encoding.widths),
            "store_schema": encoded_stores.schema.jsonValue(),
            "hot_stores": hot_stores,
        }
        files.write_json(spark, f"{path}/features.json", state)


# Same-day footfall is the best predictor of sales, but it is not available at forecast time.
FORECAST_PLAN = FeaturePlan().without("customers")


@dataclass(frozen=True)
class FittedFeatures:
    """The fitted state needed to reproduce the training features at scoring time.

    `stores` has one row per store in the training data, with its imputed columns, footfall and encodings.
    `columns` lists the feature table's columns, with all indicators packed into the `one_hot` array; `layout` lists
    the same features with one entry per categorical column. `hot_stores` holds the store IDs, known or unknown,
    that account for a large share of the history and need skew handling in a shuffle join.
    """

    plan: FeaturePlan
    day_fills: dict[str, str]
    store_fills: dict[str, str]
    day_inputs: list[str]
    columns: list[str]
    layout: list[Feature]
    encoding: FittedEncoding
    stores: DataFrame
    hot_stores: KeyShares | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        state = files.read_json(spark, f"{path}/features.json")
        return cls(
            plan=FeaturePlan.from_config(state["plan"]),
            day_fills=state["day_fills"],
            store_fills=state["store_fills"],
            day_inputs=state["day_inputs"],
            columns=state["columns"],
            layout=[Feature(*feature) for feature in state["layout"]],
            encoding=FittedEncoding.load(spark, f"{path}/encoding"),
            stores=spark.read.schema(
                StructType.fromJson(state["store_schema"])
            ).parquet(f"{path}/stores"),
            hot_stores=state.get("hot_stores"),
        )

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.encoding.tables.n_rows

    @property
    def enriched_stores(self) -> DataFrame:
        """The imputed columns and average footfall of each store in the training data."""
        return self.stores.drop(*self.encoding.looked_up)

    def describe(self, layout: Sequence[Feature]) -> DataFrame:
        """Return one row per feature or indicator: `position_no`, `feature_name`, `feature_kind`, `column_name`."""
        offsets = accumulate((feature.width for feature in layout), initial=0)
        rows = [
            (offset, feature.kind, feature.name)
            for offset, feature in zip(offsets, layout)
            if feature.width
        ]
        df = create_small_df(
            self.stores.sparkSession,
            rows,
            "start int, feature_kind string, column_name string",
        )
        indicators = self.encoding.indicators().withColumn(
            "feature_kind", F.lit("indicator")
        )
        return (
            df.join(indicators, ["feature_kind", "column_name"], "left")
            .select(
                (F.col("start") + F.coalesce("code", F.lit(0)))
                .cast("int")
                .alias("position_no"),
                F.concat_ws("_", "column_name", "category").alias("feature_name"),
                "feature_kind",
                "column_name",
            )
            .orderBy("position_no")
        )

    def transform(
        self,
        daily_df: DataFrame,
        keep: Sequence[str] = (),
        optional: Sequence[str] = (),
        with_codes: bool = False,
    ) -> DataFrame:
        """Return only the `keep` columns, the store ID, the date and the features in training order.

        Rows without sales are dropped if the input has a sales column. Rows for stores not seen in training are
        also dropped. A missing input column raises an error unless it is the label or listed in `optional`.
        `with_codes` also keeps `indicator_codes`, which is used to build sparse vectors for large vocabularies.
        """
        require_columns(
            daily_df,
            [name for name in self.day_inputs if name not in (LABEL_COLUMN, *optional)],
        )
        daily_df = align_columns(
            daily_df,
            unique([*keep, *existing_columns(self.day_inputs, daily_df.columns)]),
        )
        imputed_df = apply_fills(clean_days(daily_df), self.day_fills)
        encoded_df = self.encoding.transform(
            with_calendar_features(
                join_stores_size_aware(imputed_df, self.stores, self.hot_stores)
            )
        )
        output_cols = [
            *keep,
            *STORE_DAY_KEY,
            *self.columns,
            *([INDICATOR_CODES] if with_codes else []),
        ]
        return align_columns(
            encoded_df, existing_columns(output_cols, encoded_df.columns)
        )

    def widen(self, df: DataFrame) -> DataFrame:
        """Expand the `one_hot` array of a transformed DataFrame into one `<column>_<value>` column per indicator."""
        if ONE_HOT not in df.columns:
            return df
        indicators = self.describe(
            [feature for feature in self.layout if feature.kind == "indicator"]
        )
        names = deduplicate_names(
            [row.feature_name for row in indicators.collect()], taken=df.columns
        )
        columns = [named(name) for name in df.columns]
        one_hot_index = df.columns.index(ONE_HOT)
        columns[one_hot_index : one_hot_index + 1] = [
            F.col(ONE_HOT)[i].alias(name) for i, name in enumerate(names)
        ]
        return df.select(*columns)

    def refit(self, daily_df: DataFrame) -> "FittedFeatures":
        """Return a copy with fill values and frequencies refitted on `daily_df`, keeping the stores and layout."""
        require_columns(daily_df, ["store_id"])
        stats_df, day_fills = _tally_days(daily_df, self.plan)
        frequency_tables = CategoryTables.fit(
            _with_store_columns(stats_df, self.enriched_stores),
            self.encoding.plan.frequency,
            new_temp_folder(daily_df.sparkSession, "refitted-shares"),
            ranked=False,
        )
        encoding = replace(self.encoding, shares=frequency_tables)
        refitted = replace(
            self,
            day_fills=day_fills,
            encoding=encoding,
            hot_stores=_find_hot_stores(stats_df),
        )
        return refitted.with_stores(self.enriched_stores)

    def with_stores(self, enriched_df: DataFrame) -> "FittedFeatures":
        """Return a copy that uses another enriched store table, such as a corrected version of the published CSV.

        Raises an error on malformed numbers, and on duplicate stores, which would produce duplicate predictions.
        """
        schema = self.enriched_stores.schema
        require_columns(enriched_df, schema.names)
        cast_exprs = {
            field.name: named(field.name).try_cast(field.dataType) for field in schema
        }
        mismatched_cols = [
            field.name
            for field in schema
            if field.dataType != enriched_df.schema[field.name].dataType
        ]
        require_parsable(
            enriched_df, {name: cast_exprs[name] for name in mismatched_cols}
        )
        typed_df = enriched_df.select(
            *[expr.alias(name) for name, expr in cast_exprs.items()]
        )
        stores = self.encoding.encoded_stores(apply_fills(typed_df, self.store_fills))
        duplicate_id = (
            stores.groupBy("store_id")
            .count()
            .filter("count > 1")
            .agg(F.min("store_id"))
            .first()[0]
        )
        if duplicate_id is not None:
            raise InputError(
                f"the enriched stores hold the store {duplicate_id} more than once"
            )
        return replace(self, stores=stores)


def _impute_history_and_stores(
    history: DataFrame, stores: DataFrame, plan: FeaturePlan
) -> tuple[DataFrame, dict[str, str], DataFrame, dict[str, str]]:
    """Return the imputed history aggregates, daily fill values, imputed stores and store fill values."""
    require_columns(history, ["store_id", LABEL_COLUMN])
    require_columns(stores, ["store_id"])
    stores = stores.drop(*METADATA_COLUMNS)
    stores = stores.toDF(
        *deduplicate_names(stores.columns, taken=set(history.columns) - {"store_id"})
    )
    (stats_df, day_fills), store_fills = run_concurrently(
        history.sparkSession,
        lambda: _tally_days(history, plan),
        lambda: fit_fills(stores, plan.store_fills),
    )
    return stats_df, day_fills, apply_fills(stores, store_fills), store_fills


def _tally_days(
    daily_df: DataFrame, plan: FeaturePlan
) -> tuple[DataFrame, dict[str, str]]:
    """Aggregate by store and category in a single scan, and return the imputed aggregates and fill values."""
    rules = plan.day_fills.limited_to(daily_df.columns)
    encoder_inputs = [
        "sale_date" if name in CALENDAR_FEATURES else name
        for name in plan.encoding.columns
    ]
    agg_rules = rules
    extra_aggs = label_aggregates(daily_df)
    if {"customers", "is_open"} <= set(daily_df.columns):
        agg_rules = replace(rules, mean=unique([*rules.mean, "customers"]))
        extra_aggs.append(open_count())
    group_cols = ["store_id", *existing_columns(encoder_inputs, daily_df.columns)]
    stats_df = stored(
        tally(clean_days(daily_df), agg_rules, group_cols, extra_aggs), "day-tally"
    )
    fill_values = fills_from_tally(stats_df, rules)
    return apply_fills(stats_df, fill_values), fill_values


def _enrich_stores(
    stores: DataFrame, stats_df: DataFrame, day_fills: dict[str, str]
) -> DataFrame:
    """Filter to stores in `stats_df` and add average footfall, unless it already exists or cannot be computed."""
    if "customer_per_day" in stores.columns or "open_count" not in stats_df.columns:
        return stores.join(stats_df.select("store_id").distinct(), "store_id")
    totals_df = add_tallies(
        stats_df.select("store_id", *FOOTFALL_SUM_COLUMNS), ["store_id"]
    )
    fill_value = F.lit(day_fills.get("customers", 0))
    return stores.join(
        compute_store_footfall(totals_df, fill_value).select(
            "store_id", "customer_per_day"
        ),
        "store_id",
    )


def _with_store_columns(stats_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store columns and calendar features. The aggregates have few rows per store, so the join is not skewed."""
    return with_calendar_features(join_stores(stats_df, stores, hot_stores={}))


def _find_hot_stores(stats_df: DataFrame) -> KeyShares:
    return hot_keys_from_tally(stats_df, ["store_id"])["store_id"]


def build_feature_layout(
    columns: Sequence[str], widths: Mapping[str, int]
) -> list[Feature]:
    """Return a `Feature` per column, expanding `one_hot` into its source columns and their indicator counts."""
    layout = []
    for name in columns:
        if name == ONE_HOT:
            layout += [
                Feature(column, "indicator", width) for column, width in widths.items()
            ]
        else:
            layout.append(Feature(name, "label" if name == LABEL_COLUMN else "number"))
    return layout
