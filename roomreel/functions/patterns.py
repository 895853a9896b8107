"""City name labels used by the city reports."""

from __future__ import annotations

from pyspark.sql import Column

# The two city groups: names beginning with a capital A, and names holding a hyphen-minus.
STARTS_WITH_A = "Starts with A"
CONTAINS_HYPHEN = "Contains hyphen"
CITY_GROUPS = {STARTS_WITH_A: ("startswith", "A"), CONTAINS_HYPHEN: ("contains", "-")}


def city_group_match(label: str, city: Column) -> Column:
    """Exact, case-sensitive, untrimmed match of a city name against one group."""
    how, text = CITY_GROUPS[label]
    return city.startswith(text) if how == "startswith" else city.contains(text)


def any_city_group(city: Column) -> Column:
    """True when the name belongs to at least one city group."""
    cond = None
    for label in CITY_GROUPS:
        m = city_group_match(label, city)
        cond = m if cond is None else (cond | m)
    return cond
