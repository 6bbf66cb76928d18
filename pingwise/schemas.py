"""Declared schemas of every stored table. Nothing is inferred."""

from pyspark.sql import types as T

_s, _l, _i, _d, _ts = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PING_FEED = _struct(("kafka_partition", _i), ("kafka_offset", _l), ("broker_time", _ts), ("value", _s))

APP_USERS = _struct(("user_id", _l), ("username", _s), ("full_name", _s), ("email", _s),
                    ("phone_number", _s), ("user_type", _s), ("gender", _s), ("age", _i),
                    ("profession", _s), ("interests", _s), ("country", _s), ("city", _s),
                    ("registration_time", _ts))

SHOPS = _struct(("shop_id", _l), ("shop_name", _s), ("address", _s), ("category", _s),
                ("lat", _d), ("lon", _d), ("created_at", _ts), ("updated_at", _ts))

USER_EVENTS = _struct(("event_id", _l), ("event_time", _ts), ("user_id", _l), ("latitude", _d),
                      ("longitude", _d), ("poi_range", _d), ("poi_name", _s), ("poi_info", _s))

LATLON = _struct(("lat", _d), ("lon", _d))

OSM_ELEMENTS = _struct(("fetched_at", _ts), ("type", _s), ("osm_id", _l), ("lat", _d), ("lon", _d),
                       ("center", LATLON), ("tags", T.MapType(_s, _s)))

OLD_IMAGE = _struct(("name", _s), ("address", _s), ("category", _s))
NEW_IMAGE = _struct(("name", _s), ("address", _s), ("category", _s), ("geom", _s))

SHOPS_CHANGE_LOG = _struct(("id", _l), ("shop_id", _l), ("change_type", _s), ("change_time", _ts),
                           ("old_values", OLD_IMAGE), ("new_values", NEW_IMAGE))

PROFILE = _struct(("age", _i), ("profession", _s), ("interests", _s))
POI = _struct(("name", _s), ("category", _s), ("description", _s))

MESSAGE_REQUESTS = _struct(("request_id", _l), ("request_time", _ts), ("user_id", _l), ("shop_id", _l),
                           ("profile", PROFILE), ("poi", POI))

METRIC_SAMPLES = _struct(("ts", _ts), ("metric", _s), ("labels", T.MapType(_s, _s)), ("value", _d))

LOG_LINES = _struct(("path", _s), ("value", _s))

STORED_MONTHLY_SUMMARY = _struct(("month", T.DateType()), ("shop_id", _s), ("total_visits", _l), ("unique_visitors", _l),
                                 ("avg_distance", _d), ("calculated_at", _ts))

HOLIDAYS = _struct(("day", T.DateType()), ("name", _s))

# The raw map-data response as landed by the downloader: {"elements": [...]}.
OSM_RESPONSE = _struct(("elements", T.ArrayType(_struct(
    ("type", _s), ("id", _l), ("lat", _d), ("lon", _d), ("center", LATLON),
    ("tags", T.MapType(_s, _s))))))

TABLES = {
    "ping_feed": PING_FEED,
    "app_users": APP_USERS,
    "shops": SHOPS,
    "user_events": USER_EVENTS,
    "osm_elements": OSM_ELEMENTS,
    "shops_change_log": SHOPS_CHANGE_LOG,
    "message_requests": MESSAGE_REQUESTS,
    "metric_samples": METRIC_SAMPLES,
    "host_samples": METRIC_SAMPLES,
    "stored_monthly_summary": STORED_MONTHLY_SUMMARY,
    "app_log_lines": LOG_LINES,
    "container_log_lines": LOG_LINES,
    "holidays": HOLIDAYS,
}
