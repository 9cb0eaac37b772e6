"""Entity history operators: latest records, change detection, previous-row lookups, SCD Type 2 and as-of joins.

None requires an entity's history to fit in one task, so they tolerate skew such as one account with a third of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.names import column, columns
from screenmart.functions.reshape import explode_records
from screenmart.functions.text import concat_matching_names
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.joins import filter_by_unskewed_keys
from screenmart.operators.ordering import first_per_group, range_partition_and_sort


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Each task drops its outdated rows before the shuffle."""
    return first_per_group(df, key_cols, [column(name).desc() for name in version_cols])


def find_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Return keys whose latest version is an incoming row, with that row as ``new`` and any existing row as ``old``.

    ``incoming_df`` must be checkpointed and have one row per key. Only existing rows with these keys are shuffled.
    """
    record = F.struct(columns(incoming_df.columns))
    version = F.struct(columns(version_cols))
    matched_df = filter_by_unskewed_keys(existing_df, incoming_df, key).withColumn(
        "_known_rank", version
    )
    grouped = matched_df.unionByName(incoming_df, allowMissingColumns=True).groupBy(
        column(key)
    )
    latest_df = grouped.agg(
        F.max_by(record, "_known_rank").alias("old"),
        F.max_by(record, version).alias("new"),
    )
    return latest_df.filter("old IS DISTINCT FROM new")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or revised between two snapshots of a table with one row per key.

    ``changed_columns`` lists the columns that differ in a revised row. ``old`` and ``new`` hold the compared columns.
    """
    values = F.struct(columns(compare_cols))
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("revised")
    )
    changed_cols = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in sorted(compare_cols)}
    )
    return (
        old_df.select(column(key), values.alias("old"))
        .join(new_df.select(column(key), values.alias("new")), key, "full")
        .filter(~before.eqNullSafe(after))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns", F.when(F.col("change_type") == "revised", changed_cols)
        )
    )


def pair_with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``cols`` from the preceding row, dropping the first row of each group."""
    paired_df = (
        range_partition_and_sort(df, order_by, by)
        .last_before("previous", F.struct(columns(cols)))
        .rows
    )
    return paired_df.filter("previous IS NOT NULL")


def build_scd2_history(
    df: DataFrame, key: str, attribute: str, time: str, tie_break: str
) -> DataFrame:
    """Build a Type 2 slowly changing dimension by collapsing consecutive equal values into one version.

    A version is valid from its first observation until the next version starts. ``n_rows`` counts its observations.
    """
    observations_df = df.select(columns([key, time, tie_break, attribute]))
    value = F.struct(column(attribute))
    is_new_version = ~value.eqNullSafe(F.col("_previous"))
    ordered = range_partition_and_sort(
        observations_df, [time, tie_break], [key]
    ).last_before("_previous", value)
    versioned_df = ordered.sum_before(
        {"_earlier_runs": is_new_version.cast("int")}
    ).rows

    # An observation that starts a version also closes the previous one, which avoids a self-join.
    prev_version = F.col("_earlier_runs")
    null = F.lit(None)
    current_record = {
        "version_no": prev_version + is_new_version.cast("int"),
        "_value": value,
        "_from": column(time),
        "_to": null,
    }
    closing_record = {
        "version_no": F.when(is_new_version, prev_version),
        "_value": null,
        "_from": null,
        "_to": column(time),
    }
    return (
        versioned_df.select(
            column(key), explode_records([current_record, closing_record])
        )
        .filter("version_no > 0")
        .groupBy(column(key), F.col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max("_value")[attribute].alias(attribute),
            F.min("_from").alias("valid_from"),
            F.max("_to").alias("valid_to"),
            F.count("_value").alias("n_rows"),
        )
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at or before the left row's timestamp.

    Each order names a timestamp column and a unique ID column; ties on the right go to the highest ID. Null keys
    and timestamps never match. Both sides are unioned into one timeline to avoid generating candidate pairs.
    """

    def to_events(
        df: DataFrame, order: tuple[str, str], side: str, cols: Sequence[str]
    ) -> DataFrame:
        events_df = df.select(
            *columns([on, *order]), F.lit(side == "_left"), F.struct(columns(cols))
        )
        return events_df.toDF("_key", "_time", "_id", "_is_left", side)

    left_events_df = to_events(left, left_order, "_left", left.columns)
    right_events_df = to_events(
        drop_missing(right, [on, right_order[0]]),
        right_order,
        "_right",
        right.drop(on).columns,
    )
    timeline = range_partition_and_sort(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True),
        ["_time", "_is_left", "_id"],
        ["_key"],
    )
    return (
        timeline.last_before("_match", F.col("_right"))
        .rows.filter("_is_left")
        .select("_left.*", "_match.*")
    )
