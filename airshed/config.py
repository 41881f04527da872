"""Fixed parameters of the air-quality jobs.

These are the defaults the prepare, train and serve jobs use; every operator
takes them as arguments so that another region or period only changes the
call, not the code.
"""

from __future__ import annotations

import datetime as _dt

# Region box as (min lon, min lat, max lon, max lat); edges are inclusive.
REGION_BBOX = (-122.6445, 37.1897, -121.5871, 38.2033)

# Catalog parameter id of PM2.5 sensors.
PM25_PARAMETER_ID = 2

# Raw readings parameter name of PM2.5.
PM25_PARAMETER = "pm25"

# UTC offsets that mark a reading as Pacific local time (standard, daylight).
PACIFIC_OFFSETS = ("-08:00", "-07:00")

# Zone of the local wall clock.
LOCAL_TZ = "America/Los_Angeles"

# The prepare job trains on the 12 complete months before this date.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)
TRAILING_MONTHS = 12

# Series coverage and weather distance rules of the prepare job.
MIN_ROWS = 1000
MAX_MILES = 3.0

# Window shape: hours of history per input, hours of target per output.
HISTORY = 24
HORIZON = 24

# Serving: hours of recent pollution and hours fed to the model.
RECENT_HOURS = 48
SERVE_HOURS = 24

# Valid PM2.5 range of the training data; missing becomes the lower bound.
CLAMP_LO = 0.0
CLAMP_HI = 100.0

# Coordinate keys are rounded to this many decimals.
COORD_DIGITS = 6

# Weather variables of the hourly provider feed, in feed order.
WEATHER_VARS = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "wind_speed_10m",
    "wind_direction_10m",
)

# Model channels in their fixed order; the wind pair is cos first.
CHANNELS = (
    "value",
    "aq_lat",
    "aq_lon",
    "lat_diff",
    "lon_diff",
    "distance_mi",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "w_elevation",
    "wind_speed_10m",
    "month_sin",
    "month_cos",
    "hour_sin",
    "hour_cos",
    "dayofweek_sin",
    "dayofweek_cos",
    "dayofyear_sin",
    "dayofyear_cos",
    "wind_direction_10m_cos",
    "wind_direction_10m_sin",
)

# The model target is channel 0.
TARGET = "value"

# Hyperparameter search space of the sequence forecaster.
SEARCH_LAYERS = (1, 2, 3)
SEARCH_UNITS = (32, 64, 96, 128)
SEARCH_DROPOUT = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
SEARCH_LEARNING_RATES = (1e-2, 1e-3, 1e-4)
SEARCH_TRIALS = 15
SEARCH_REPEATS = 2
SEARCH_EPOCHS = 10
BATCH_SIZE = 32
FINAL_EPOCHS = 80
PATIENCE = 10
