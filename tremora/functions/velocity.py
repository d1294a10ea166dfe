"""Apparent velocity of a detection from its slowness (seconds per degree)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used to turn degrees of arc into metres, in metres
EARTH_RADIUS_M = 6_367_470.0

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def velocity_columns(slowness: Column) -> tuple[Column, Column]:
    """``(velocity, velocity_m_s)``.

    ``velocity`` is the historical form, slowness times metres per degree;
    ``velocity_m_s`` is the physical apparent velocity, metres per degree
    divided by slowness, null when the slowness is 0 or null.
    """
    velocity = slowness * F.lit(EARTH_RADIUS_M) * F.pi() / F.lit(180.0)
    true_velocity = F.when(slowness != 0, F.lit(EARTH_RADIUS_M) * F.pi() / F.lit(180.0) / slowness)
    return velocity, true_velocity
