"""The accident report schema and the column groups shared across jobs."""

ROW_ID = "row_id"
LAT = "start_lat"
LNG = "start_lng"

# Boolean flags for road features near the accident location.
ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
)

# The 46 report columns, in storage order, with their Spark types. Timestamps arrive as strings.
REPORT_TYPES = {
    "accident_id": "string",
    "data_source": "string",
    "severity": "int",
    "start_time": "string",
    "end_time": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "distance_mi": "double",
    "description": "string",
    "street": "string",
    "city": "string",
    "county": "string",
    "state": "string",
    "zipcode": "string",
    "country": "string",
    "time_zone": "string",
    "airport_code": "string",
    "weather_timestamp": "string",
    "temperature_f": "double",
    "wind_chill_f": "double",
    "humidity_pct": "double",
    "pressure_in": "double",
    "visibility_mi": "double",
    "wind_direction": "string",
    "wind_speed_mph": "double",
    "precipitation_in": "double",
    "weather_condition": "string",
    **dict.fromkeys(ROAD_FLAGS, "boolean"),
    "turning_loop": "boolean",
    "sunrise_sunset": "string",
    "civil_twilight": "string",
    "nautical_twilight": "string",
    "astronomical_twilight": "string",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)

TIME_COLUMNS = ("start_time", "end_time", "weather_timestamp")

# Columns that no analysis uses. Only some deliveries have "number", the house number.
UNUSED_COLUMNS = (
    "accident_id",
    "end_lat",
    "end_lng",
    "description",
    "number",
    "zipcode",
    "country",
    "airport_code",
    "weather_timestamp",
    "wind_chill_f",
    "precipitation_in",
    "turning_loop",
)

WEATHER_READINGS = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
)

SEVERITIES = (1, 2, 3, 4)
MIN_SEVERE_LEVEL = 3

# A feed message is a full report plus a message ID and the time it was sent.
FEED_TYPES = {"message_id": "bigint", "sent_at": "timestamp_ntz", **REPORT_TYPES}

DEFAULT_SEED = 42


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a ``{name: type}`` mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
