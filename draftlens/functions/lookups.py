"""Static dimension lookups: league regions and role display order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftlens.schema import ROLES

# Domestic leagues by region, spelled as in the export.
REGION_LEAGUES = {
    "Korea": ("LCK", "LCK CL"),
    "China": ("LPL", "LDL"),
    "Europe": ("LEC", "EMEA Masters"),
    "North America": ("LCS", "LCS Challengers", "NACL"),
    "Latin America": ("LLA",),
    "Brazil": ("CBLOL", "CBLOL Academy"),
    "Pacific": ("PCS",),
    "Japan": ("LJL",),
    "Turkey": ("TCL",),
    "Oceania": ("LCO",),
    "Vietnam": ("VCS",),
}
# A league whose name contains one of these is an international event.
INTERNATIONAL_PATTERN = "MSI|Worlds"
# Sorts unknown roles after the five known ones.
UNKNOWN_ROLE_ORDER = 99


def league_region(
    column_name: str, regions: Mapping[str, Sequence[str]] = REGION_LEAGUES
) -> Column:
    """Map a league to its region by exact name, using ``Other`` for unknown or null leagues."""
    league = F.col(column_name)
    domestic = [
        F.when(league.isin(*leagues), region) for region, leagues in regions.items()
    ]
    international = F.when(league.rlike(INTERNATIONAL_PATTERN), "International")
    return F.coalesce(*domestic, international, F.lit("Other"))


def role_order(column_name: str) -> Column:
    """Return a role's display order, from 1 for top to 5 for support."""
    cases = [
        F.when(F.col(column_name) == role, order)
        for order, role in enumerate(ROLES, start=1)
    ]
    return F.coalesce(*cases, F.lit(UNKNOWN_ROLE_ORDER))
