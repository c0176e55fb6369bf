"""Known record categories, with their groups and source authorities."""

from collections import defaultdict
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Maps group -> category -> source authority (publisher).
CATALOGUE = {
    "hazard": {
        "tornadoes": "NOAA",
        "storm_events": "NOAA",
        "earthquakes": "USGS",
        "volcanoes": "USGS",
        "fireballs": "NASA",
    },
    "landmark": {
        "caves": "OpenStreetMap",
        "ghost_towns": "OpenStreetMap",
        "megalithic_sites": "Megalithic Portal",
        "thermal_springs": "NOAA",
        "shipwrecks": "NOAA",
        "meteorite_landings": "NASA",
    },
    "anomaly": {
        "ufo_sightings": "NUFORC",
        "bigfoot_sightings": "BFRO",
        "haunted_places": "Shadowlands Index",
    },
}
OTHER_GROUP = "other"
UNKNOWN_AUTHORITY = "Unknown"

GROUPS = tuple(CATALOGUE)
HAZARDS = tuple(CATALOGUE["hazard"])
LANDMARKS = tuple(CATALOGUE["landmark"])
ANOMALIES = tuple(CATALOGUE["anomaly"])
KNOWN_CATEGORIES = HAZARDS + LANDMARKS + ANOMALIES

# Landmarks that tour operators bundle together, and categories that indicate geological activity.
ATTRACTIONS = ("caves", "megalithic_sites", "thermal_springs")
GEOLOGY = ("earthquakes", "volcanoes", "thermal_springs")


@cache
def category_group(category: str = "category") -> Column:
    """Map a category to its group by exact match, defaulting to ``other``."""
    group_by_category = {
        name: group for group, categories in CATALOGUE.items() for name in categories
    }
    return _map_category(col(category), group_by_category, OTHER_GROUP)


@cache
def source_authority(category: str = "category") -> Column:
    """Map a category to its source authority by exact match, defaulting to ``Unknown``."""
    authority_by_category = {
        name: authority
        for categories in CATALOGUE.values()
        for name, authority in categories.items()
    }
    return _map_category(col(category), authority_by_category, UNKNOWN_AUTHORITY)


def _map_category(
    category: Column, label_by_category: Mapping[str, str], default: str
) -> Column:
    categories_by_label = defaultdict(list)
    for name, label in label_by_category.items():
        categories_by_label[label].append(name)
    return coalesce(
        *(
            when(category.isin(names), label)
            for label, names in categories_by_label.items()
        ),
        lit(default)
    )
