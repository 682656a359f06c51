"""Schemas of reports, broker records, zones and decisions."""

from pyspark.sql import types as T

# The 17 fields of a report, in wire order.
REPORT_FIELDS = [
    ("report_id", T.StringType()),
    ("report_kind", T.StringType()),
    ("incident_id", T.StringType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
    ("description", T.StringType()),
    ("district", T.StringType()),
    ("neighborhood", T.StringType()),
    ("incident_lat", T.DoubleType()),
    ("incident_lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("reported_at", T.StringType()),
    ("status", T.StringType()),
    ("ended_at", T.StringType()),
    ("source", T.StringType()),
    ("reporter", T.StructType([T.StructField("id", T.StringType())])),
]
REPORT_FIELD_NAMES = [name for name, _ in REPORT_FIELDS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REPORT_FIELDS])

# Fields that decide the cells and their labels.
DECISION_INPUT_FIELDS = [
    "report_kind", "type", "district", "neighborhood",
    "incident_lat", "incident_lon", "reported_at",
]


def report_schema(fields=None) -> T.StructType:
    """The report schema, narrowed to ``fields`` so JSON parsing reads less."""
    if fields is None:
        return REPORT_SCHEMA
    wanted = set(fields)
    return T.StructType([f for f in REPORT_SCHEMA.fields if f.name in wanted])


# Broker record layout of the stored topic dump.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CELL_KEYS = ["window_start", "district", "neighborhood", "type"]
ZONE_KEYS = ["district", "neighborhood", "type"]

# The 12 decision columns, in the order the CSV files and the API use.
DECISION_COLUMNS = [
    "window_start", "window_end", "district", "neighborhood", "type",
    "new_count", "end_count", "first_event_ts", "last_event_ts",
    "lat_avg", "lon_avg", "decision_reason",
]
DECISION_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("district", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("new_count", T.LongType()),
    T.StructField("end_count", T.LongType()),
    T.StructField("first_event_ts", T.TimestampType()),
    T.StructField("last_event_ts", T.TimestampType()),
    T.StructField("lat_avg", T.DoubleType()),
    T.StructField("lon_avg", T.DoubleType()),
    T.StructField("decision_reason", T.StringType()),
])
DECISION_CSV_HEADER = ",".join(DECISION_COLUMNS)

ZONE_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
])
