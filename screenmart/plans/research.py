"""Export for external research, with k-anonymity enforced on demographic profiles."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.operators.anonymity import (
    check_anonymity,
    suppress_identifiers,
    assign_suppression_levels,
)
from screenmart.operators.joins import lookup
from screenmart.screening import ANSWERS, OUTCOME, with_age_band
from screenmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESEARCH_EXPORT = "export.screenings_anonymous"

QUASI_IDENTIFIERS = ("age_band", "gender", "region_name", "country", "ethnicity")
MAX_SUPPRESSED_COLUMNS = 3
RESEARCH_COLUMNS = (*ANSWERS, "score", "born_with_jaundice", "family_history", OUTCOME)


class ResearchExport(NamedTuple):
    """The export folder, released row counts by number of suppressed columns (0-3), and withheld row count."""

    folder: str
    released: list[int]
    withheld: int


def export_anonymous(
    warehouse: Warehouse, silver: DataFrame, countries: DataFrame, k: int = 10
) -> ResearchExport:
    """Replace the export with a k-anonymous dataset, in which at least ``k`` rows share each profile.

    For rare profiles, ethnicity is suppressed first, then country, then region; only then are the rows withheld.
    Suppression levels are computed from profile counts. ``silver`` is read twice, so it should be stored or
    checkpointed. The written rows are validated before they are published.
    """
    screenings = with_age_band(silver)
    profile_cols = [name for name in QUASI_IDENTIFIERS if name != "region_name"]
    profile_counts = checkpoint_df(
        screenings.groupBy(*profile_cols).agg(F.count("*").alias("n_rows"))
    )
    profiles = checkpoint_df(
        lookup(profile_counts, countries.select("country", "region_name"), ["country"])
    )
    suppression_levels = assign_suppression_levels(
        profiles, QUASI_IDENTIFIERS, k, MAX_SUPPRESSED_COLUMNS
    )

    released_df = lookup(
        screenings.select(*profile_cols, *RESEARCH_COLUMNS),
        suppression_levels.drop("n_rows"),
        profile_cols,
    ).filter("n_hidden IS NOT NULL")
    export = warehouse.open(RESEARCH_EXPORT)
    written_df = export.replace(
        export.group,
        suppress_identifiers(released_df, QUASI_IDENTIFIERS).select(
            "n_hidden", *QUASI_IDENTIFIERS, *RESEARCH_COLUMNS
        ),
    )
    check_anonymity(written_df, ["n_hidden", *QUASI_IDENTIFIERS], k)

    counts_by_level = dict(
        suppression_levels.groupBy("n_hidden").agg(F.sum("n_rows")).collect()
    )
    (folder,) = export.tables[export.group].folders
    result = ResearchExport(
        folder,
        [counts_by_level.get(level, 0) for level in range(MAX_SUPPRESSED_COLUMNS + 1)],
        counts_by_level.get(None, 0),
    )
    export.publish(k=k, released=result.released, withheld=result.withheld)
    log.info("%s: rows by hidden columns %s, %d withheld", *result)
    return result
