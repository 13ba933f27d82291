"""Column names shared by the gridded tables."""

# Measures of the cell-day weather table, in table order.
MEASURES = [
    "elevation_m", "air_temp", "temperature", "max_temp", "min_temp", "dew_point",
    "rel_hum", "humidity", "wind_speed", "wind_direction", "wind_gust_speed",
    "precipitation", "rain_mm", "snow_depth", "swe", "pressure_mbar", "mslp",
    "solar_radiation", "precip_detector_ratio", "standard_snow",
]

# Key of every cell-day table, and the cell coordinates derived from it.
CELL_DAY_KEY = ["date", "cell_x", "cell_y"]
CELL_COORDS = ["longitude", "latitude"]

TARGET = "fire_size_ha"

# Columns of the cell-day weather table, in order.
WEATHER_COLUMNS = CELL_DAY_KEY + CELL_COORDS + ["n_readings"] + MEASURES

# Columns of the joined weather-and-fire table, in order.
JOINED_COLUMNS = WEATHER_COLUMNS + [TARGET, "n_fires"]
