"""Gold layer: the cleaned screenings stored as a star schema.

Every build regenerates the surrogate keys, so a fact table is only valid with dimensions from the same build.
Dimensions are therefore staged, invisible to readers, and published in the same release as the fact table.
"""

import logging

from pyspark.sql import DataFrame

from screenmart.execution import map_concurrently
from screenmart.operators.star import (
    Dimension,
    Star,
    StarSpec,
    build_dimension,
    build_fact,
    validate_keys,
    distinct_tuples_per_set,
    flatten,
    lookup_keys,
    get_new_dimension_rows,
)
from screenmart.plans.silver import SILVER
from screenmart.screening import CLEAN_COLUMNS, LOAD_COLUMNS, STAR
from screenmart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

GOLD = "gold.star"
STAGED_DIMENSIONS = "staging.dimensions"
WIDE_EXPORT = "export.screenings_wide"

# Sort order for reproducible screening keys: by load, then by the form's values within each load.
KEY_ORDER = (*LOAD_COLUMNS, *CLEAN_COLUMNS)


def _write_dimensions(release: Release, df: DataFrame, spec: StarSpec) -> None:
    """Clear the release and write new dimensions, since their keys invalidate any existing fact table."""
    release.tables.clear()
    map_concurrently(
        df.sparkSession,
        lambda dim: release.replace(dim.name, build_dimension(df, dim)),
        spec.dimensions,
    )


def read_dimensions(release: Release, spec: StarSpec = STAR) -> dict[str, DataFrame]:
    """Return a release's dimension tables, keyed by name."""
    return {dim.name: release.read(dim.name) for dim in spec.dimensions}


def read_star(release: Release, spec: StarSpec = STAR) -> Star:
    """Read a release's fact table and its matching dimensions."""
    return Star(spec, release.read(spec.fact), read_dimensions(release, spec))


def publish_star(
    warehouse: Warehouse, df: DataFrame, spec: StarSpec = STAR, name: str = GOLD
) -> Star:
    """Rebuild and publish a star schema from any wide table in a single step."""
    release = warehouse.open(name)
    _write_dimensions(release, df, spec)
    release.replace(spec.fact, build_fact(df, spec, read_dimensions(release, spec)))
    release.publish(rekeyed=spec.fact)
    return read_star(release, spec)


def stage_dimensions(warehouse: Warehouse) -> None:
    """Build the four dimensions from Silver and write them to Gold's folders without publishing them."""
    silver, staged, gold = (
        warehouse.open(name) for name in (SILVER, STAGED_DIMENSIONS, GOLD)
    )
    _write_dimensions(gold, silver.read(), STAR)
    staged.tables = gold.tables
    staged.commit(built_from=[silver.version])


def publish_fact(warehouse: Warehouse, reproducible: bool = False) -> int:
    """Build the fact table against the staged dimensions, publish all five tables, and return the fact row count."""
    silver, staged, gold = (
        warehouse.open(name) for name in (SILVER, STAGED_DIMENSIONS, GOLD)
    )
    if staged.notes.get("built_from") != [silver.version]:
        raise LookupError("No dimensions have been staged for the current Silver table")
    gold.tables = dict(staged.tables)
    silver_df = silver.read().select(*KEY_ORDER)
    row_count = gold.replace(
        STAR.fact, build_fact(silver_df, STAR, read_dimensions(gold), reproducible)
    ).count()
    gold.publish(built_from=[silver.version, staged.version], rekeyed=STAR.fact)
    log.info("gold.%s: %d rows", STAR.fact, row_count)
    return row_count


def build_gold(warehouse: Warehouse, reproducible: bool = False) -> int:
    """Rebuild the star schema from the Silver table and return the fact row count."""
    stage_dimensions(warehouse)
    return publish_fact(warehouse, reproducible)


def extend_dimensions(release: Release, clean_df: DataFrame) -> DataFrame:
    """Append new dimension members found in ``clean_df``, and return its rows as facts with their load columns.

    Existing keys are unchanged. The returned facts have no surrogate key of their own yet.
    """
    distinct_by_dim = dict(
        zip(
            STAR.dimensions,
            distinct_tuples_per_set(
                clean_df, [dim.attributes for dim in STAR.dimensions]
            ),
        )
    )

    def append_new_members(dimension: Dimension) -> None:
        existing_df = (
            release.read(dimension.name) if dimension.name in release.tables else None
        )
        new_members = get_new_dimension_rows(
            distinct_by_dim[dimension], dimension, existing_df
        )
        if existing_df is None or not new_members.isEmpty():
            release.append(dimension.name, new_members)

    map_concurrently(clean_df.sparkSession, append_new_members, STAR.dimensions)
    keyed_df = lookup_keys(clean_df, STAR.dimensions, read_dimensions(release))
    return keyed_df.select(
        *[dim.key for dim in STAR.dimensions], *STAR.measures, *LOAD_COLUMNS
    )


def export_wide(warehouse: Warehouse, target: Warehouse | None = None) -> str:
    """Validate the star schema's keys and export it as one denormalized table, replacing the previous export.

    Returns a folder of data files that analysts can read directly. Pass ``target`` to write under another root.
    """
    gold = warehouse.open(GOLD)
    star = read_star(gold)
    validate_keys(star)
    export = (target or warehouse).open(WIDE_EXPORT)
    export.replace(export.group, flatten(star).select(*CLEAN_COLUMNS, "age_band"))
    export.publish(built_from=[gold.version])
    (folder,) = export.tables[export.group].folders
    log.info("%s: written to %s", WIDE_EXPORT, folder)
    return folder
