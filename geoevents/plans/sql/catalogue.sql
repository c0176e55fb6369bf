-- The known categories, with their group and the authority that publishes them.
select *
from (
    values
        ('tornadoes', 'hazard', 'NOAA'),
        ('storm_events', 'hazard', 'NOAA'),
        ('earthquakes', 'hazard', 'USGS'),
        ('volcanoes', 'hazard', 'USGS'),
        ('fireballs', 'hazard', 'NASA'),
        ('caves', 'landmark', 'OpenStreetMap'),
        ('ghost_towns', 'landmark', 'OpenStreetMap'),
        ('megalithic_sites', 'landmark', 'Megalithic Portal'),
        ('thermal_springs', 'landmark', 'NOAA'),
        ('shipwrecks', 'landmark', 'NOAA'),
        ('meteorite_landings', 'landmark', 'NASA'),
        ('ufo_sightings', 'anomaly', 'NUFORC'),
        ('bigfoot_sightings', 'anomaly', 'BFRO'),
        ('haunted_places', 'anomaly', 'Shadowlands Index')
) as known (category, known_group, known_authority)
