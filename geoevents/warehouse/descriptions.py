"""Warehouse table and column descriptions, stored as metadata with each build."""

# Table name -> (layer, description).
TABLE_DESCRIPTIONS = {
    "stg": ("stg", "The raw records as text, unchanged, with their load time."),
    "dim_category": (
        "ds",
        "One row per distinct category, with its group and authority.",
    ),
    "dim_location": ("ds", "One row per distinct pair of usable coordinates."),
    "dim_date": (
        "ds",
        "One row per distinct valid event date, with its calendar fields.",
    ),
    "fct_events": (
        "ds",
        "One row per record, repeats included, with the keys of its dimensions.",
    ),
    "region_profile": ("marts", "Records per region and category."),
    "region_comparison": (
        "marts",
        "Records per region by group, with the risk and tourism indices.",
    ),
    "geo_heatmap": (
        "marts",
        "Records per cell and group, placed at their mean position.",
    ),
    "time_trends": (
        "marts",
        "Records per month and category, with their change over the years.",
    ),
}

COLUMN_DESCRIPTIONS = {
    "category": "Kind of record, as delivered.",
    "latitude": "Degrees north of the equator.",
    "longitude": "Degrees east of Greenwich.",
    "name": "Name of the place or event, as delivered.",
    "description": "Free text on the record, as delivered.",
    "date": "Day of the event, as delivered and in any format.",
    "loaded_at": "When the raw table was loaded.",
    "category_id": "Key of the category.",
    "category_name": "The category, exactly as it is spelt in the records.",
    "category_group": "Hazard, landmark, anomaly or other.",
    "source_authority": "Who publishes records of the category.",
    "location_id": "Key of the pair of coordinates.",
    "geo_hash": "South-west corner of the cell of 0.2 degrees.",
    "date_id": "Key of the valid date.",
    "full_date": "The day itself.",
    "year": "Calendar year.",
    "month": "Month of the year, 1 to 12.",
    "day": "Day of the month.",
    "quarter": "Quarter of the year, 1 to 4.",
    "day_of_week": "From Sunday as 0 to Saturday as 6.",
    "season": "Season of the month in the northern hemisphere.",
    "event_id": "Key of the record's identity, which repeated records share.",
    "event_name": "The record's name.",
    "event_description": "The record's free text.",
    "region": "Label of the cell of 0.2 degrees.",
    "event_count": "Number of records.",
    "total_count": "Located records that have a category.",
    "hazard_count": "Records of the group hazard.",
    "landmark_count": "Records of the group landmark.",
    "anomaly_count": "Records of the group anomaly.",
    "risk_index": "Hazards as a percentage of the row's records.",
    "tourism_index": "Landmarks as a percentage of the row's records.",
    "yoy_change_pct": "Change in percent from the same month of the latest earlier year with records.",
}
