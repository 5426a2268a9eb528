"""Business-rule constants and default job parameters."""

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class Point:
    """A position in degrees."""

    latitude: float
    longitude: float


@dataclass(frozen=True)
class BoundingBox:
    """A latitude-longitude rectangle with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class PlanarProjection:
    """A local planar projection, defined by metres per degree along each axis."""

    metres_per_degree_lat: float
    metres_per_degree_lon: float


# The routes whose pings are published to the message topic.
PUBLISHED_ROUTES = ("3", "4", "9", "20", "66", "146", "147", "151")

# City centre, downtown congestion zone and projection scale at the city's latitude.
CITY_CENTRE = Point(latitude=41.8781, longitude=-87.6298)
DOWNTOWN = BoundingBox(lat_min=41.875, lat_max=41.890, lon_min=-87.635, lon_max=-87.615)
CITY_PROJECTION = PlanarProjection(
    metres_per_degree_lat=111_000.0, metres_per_degree_lon=85_000.0
)

# Weather values used when no observation is available.
FALLBACK_CONDITION = "Unknown"
FALLBACK_TEMPERATURE = 0.0

# Maximum string lengths in the history table, in Unicode code points.
MAX_ID_LENGTH = 50
MAX_CONDITION_LENGTH = 100

# Key prefix (followed by the vehicle ID) and TTL for live status entries.
STATUS_KEY_PREFIX = "bus:"
STATUS_TTL_S = 300

# Time bucket size for dashboard charts.
PANEL_PERIOD_S = 5 * MINUTE

# A bus is moving at or above MIN_MOVING_KMH. Speeds above MAX_PLAUSIBLE_KMH indicate a
# GPS error, and speeds below SLOW_SPEED_KMH indicate congestion.
MIN_MOVING_KMH = 1.0
MAX_PLAUSIBLE_KMH = 100.0
SLOW_SPEED_KMH = 10.0

# Maximum gap between two GPS fixes of a vehicle for them to form one observed step
# (MAX_STEP_S) or belong to the same trip or track (MAX_TRIP_GAP_S).
MAX_STEP_S = 300
MAX_TRIP_GAP_S = 600

# Steps up to this distance are treated as GPS jitter from a stationary bus.
STATIONARY_DISTANCE_M = 20.0


@dataclass(frozen=True)
class PingRules:
    """City-specific settings for the ping processor."""

    time_zone: str = "UTC"
    risk_zone: BoundingBox = DOWNTOWN
    plane: PlanarProjection = CITY_PROJECTION


DEFAULT_RULES = PingRules()
