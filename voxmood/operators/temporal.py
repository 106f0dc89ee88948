"""Point-in-time feature joins and time-window aggregations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    last,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from voxmood.functions.times import epoch_hours
from voxmood.functions.vectors import is_finite, quoted
from voxmood.operators.keyed import (
    HOT_KEY_ROWS,
    find_hot_keys,
    any_null,
    salted_lookup_join,
)
from voxmood.operators.ordered import add_running_totals
from voxmood.sources.scratch import materialize


class _AsOfJoinColumns(NamedTuple):
    """The join keys and timestamp column used to match observations to history rows."""

    keys: list[str]
    observed_at: str

    def match_by_sorting(
        self, observations: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Union both sides, sort each key by time, and forward-fill the latest history row."""
        packed_observations = observations.select(
            *self.keys, self.observed_at, struct("*").alias("_asked")
        )
        combined = packed_observations.unionByName(history, allowMissingColumns=True)
        null_key_salt = when(any_null(self.keys), xxhash64("_asked"))
        window = (
            Window.partitionBy(*self.keys, null_key_salt)
            .orderBy(asc_nulls_first(self.observed_at), col("_known").isNull())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matched = combined.withColumn(
            "_match", last("_known", ignorenulls=True).over(window)
        )
        return matched.where(col("_asked").isNotNull()).select("_asked.*", "_match.*")

    def match_by_hour(
        self, observations: DataFrame, history: DataFrame, hot_rows: int
    ) -> DataFrame:
        """Match distinct timestamps in hourly buckets, then look up the rows with salted joins."""
        observations = materialize(observations)
        join_keys = [*self.keys, self.observed_at]
        timestamps = (
            history.select(*join_keys, col(self.observed_at).alias("_at"))
            .unionByName(
                observations.select(*join_keys).dropna(), allowMissingColumns=True
            )
            .groupBy(*join_keys)
            .agg(F.max("_at").alias("_at"))
        )
        hour = epoch_hours(col(self.observed_at))
        max_columns = {"_newest": col("_at")}
        matches = add_running_totals(
            timestamps, self.keys, self.observed_at, hour, maxima=max_columns
        )
        salt_options = {"spread_by": observations.columns, "hot_rows": hot_rows}
        with_match_ts = materialize(
            salted_lookup_join(
                observations, matches.drop("_at"), join_keys, **salt_options
            )
        )
        lookup = history.withColumnRenamed(self.observed_at, "_newest")
        matched = salted_lookup_join(
            with_match_ts, lookup, [*self.keys, "_newest"], **salt_options
        )
        return matched.select(*observations.columns, "_known.*")


def as_of_join(
    observations: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = ("filename",),
    observation_ts_col: str = "observed_at",
    feature_ts_col: str = "feature_ts",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each observation to the latest ``history`` row for its key at or before its timestamp.

    All joined values come from the same history row, and are null if there is no match. Candidate
    row pairs are never generated. Regular keys need one shuffle. Hot keys, with more than
    ``hot_rows`` rows across both sides, use a costlier salted path that spreads them across tasks.
    """
    join_spec = _AsOfJoinColumns(list(keys), observation_ts_col)
    payload_columns = [
        feature_ts_col,
        *(
            column
            for column in history.columns
            if column not in (*keys, feature_ts_col)
        ),
    ]
    packed_history = history.where(~any_null([*keys, feature_ts_col])).select(
        *keys,
        col(feature_ts_col).alias(observation_ts_col),
        expr(f"struct({', '.join(map(quoted, payload_columns))})").alias("_known"),
    )
    hot_keys = find_hot_keys(
        observations.select(*keys).union(packed_history.select(*keys)), keys, hot_rows
    )
    if hot_keys is None:
        return join_spec.match_by_sorting(observations, packed_history)
    regular, skewed = (
        [
            df.join(hot_keys, join_spec.keys, how).select(*df.columns)
            for df in (observations, packed_history)
        ]
        for how in ("left_anti", "left_semi")
    )
    return join_spec.match_by_sorting(*regular).union(
        join_spec.match_by_hour(*skewed, hot_rows)
    )


def get_offline_features(
    observations: DataFrame,
    history: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("filename",),
    observation_ts_col: str = "observed_at",
    feature_ts_col: str = "feature_ts",
) -> DataFrame:
    """Build a training table with point-in-time correct ``features`` for each observation."""
    if unknown_features := sorted(set(features) - set(history.columns)):
        raise KeyError(f"unknown features: {', '.join(unknown_features)}")
    feature_history = history.selectExpr(
        *map(quoted, [*keys, feature_ts_col, *features])
    )
    return as_of_join(
        observations, feature_history, keys, observation_ts_col, feature_ts_col
    )


def compute_rolling_totals(
    transactions: DataFrame,
    key: str,
    timestamp_col: str,
    amount_col: str,
    window_days: int,
) -> DataFrame:
    """Compute a rolling ``count`` and ``total`` per key and ``feature_date`` with transactions.

    The window spans ``window_days`` days, ending on the feature date. Non-finite amounts count as
    0. Rows are pre-aggregated by day, so the window sees at most one row per key and calendar day.
    """
    finite_amount = when(is_finite(col(amount_col)), col(amount_col)).otherwise(0.0)
    daily = (
        transactions.where(col(key).isNotNull() & col(timestamp_col).isNotNull())
        .groupBy(key, to_date(timestamp_col).alias("feature_date"))
        .agg(count("*").alias("count"), F.sum(finite_amount).alias("total"))
    )
    lookback = (
        Window.partitionBy(key)
        .orderBy(unix_date("feature_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.withColumns(
        {name: F.sum(name).over(lookback) for name in ("count", "total")}
    )


def recent_activity(
    requests: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Compute the request count and latest request time per caller and sliding window."""
    window = F.window("requested_at", length, slide)
    return requests.groupBy("caller_id", window["end"].alias("window_end")).agg(
        count("*").alias("request_count"),
        F.max("requested_at").alias("last_requested_at"),
    )
