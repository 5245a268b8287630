"""Record layouts of the plant's data and the topic routing of sensor messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The broker's record layout (what a Kafka source yields, plus nothing else).
MESSAGE_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A record's position in the log: one delivery of it is one record.
RECORD_KEY = ["topic", "partition", "offset"]

# Sensor topics and the payload field each one carries, with the stored column name.
# The stored spelling of pressure is "pression".
TOPIC_MEASURES = {
    "topic-machine1": ("temp", "temperature"),
    "topic-machine2": ("humd", "humidity"),
    "topic-machine3": ("pres", "pression"),
}
SENSOR_TOPICS = list(TOPIC_MEASURES)
SENSOR_TOPIC_PATTERN = r"topic-machine[0-9]+"
MEASURES = [stored for _, stored in TOPIC_MEASURES.values()]
PAYLOAD_FIELDS = [field for field, _ in TOPIC_MEASURES.values()]


def payload_schema(*measure_fields: str) -> T.StructType:
    """JSON payload of a sensor message: event time text, machine name, measures."""
    return T.StructType(
        [T.StructField("ts", T.StringType()), T.StructField("machine_name", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in measure_fields]
    )


# Decoded reading, as landed in the readings table.
READING = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("machine", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pression", T.DoubleType()),
    ]
)

# Telemetry CSV layout: no header, six columns, in this order.
TELEMETRY_COLUMNS = ["datetime", "machineID", "volt", "rotate", "pressure", "vibration"]
TELEMETRY_SIGNALS = ["volt", "rotate", "pressure", "vibration"]
TELEMETRY_HEADER = ",".join(TELEMETRY_COLUMNS)
TELEMETRY = T.StructType(
    [T.StructField("datetime", T.StringType()), T.StructField("machineID", T.StringType())]
    + [T.StructField(s, T.DoubleType()) for s in TELEMETRY_SIGNALS]
)
# The same six columns as landed text, before the number rule is applied.
TELEMETRY_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in TELEMETRY_COLUMNS])

# Signal pairs of the machine profile, in output order.
PROFILE_PAIRS = [
    ("volt", "rotate"),
    ("volt", "vibration"),
    ("volt", "pressure"),
    ("rotate", "vibration"),
    ("rotate", "pressure"),
    ("pressure", "vibration"),
]

# Shop-floor export, with quantity and type nested in data.
SHOP_FLOOR = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("ofId", T.StringType()),
        T.StructField("lineId", T.IntegerType()),
        T.StructField("lineLabel", T.StringType()),
        T.StructField("shopFloorType", T.StringType()),
        T.StructField("dateStart", T.TimestampType()),
        T.StructField("dateFinish", T.TimestampType()),
        T.StructField(
            "data",
            T.StructType(
                [T.StructField("quantity", T.IntegerType()), T.StructField("type", T.StringType())]
            ),
        ),
        T.StructField("_class", T.StringType()),
        T.StructField("prodStatus", T.BooleanType()),
    ]
)

# The same export as a flat CSV file: quantity and type are columns whose names
# hold a literal dot.
SHOP_FLOOR_FLAT = T.StructType(
    [f for f in SHOP_FLOOR.fields if f.name not in ("data", "_class", "prodStatus")]
    + [T.StructField("data.quantity", T.IntegerType()), T.StructField("data.type", T.StringType()),
       T.StructField("_class", T.StringType()), T.StructField("prodStatus", T.BooleanType())]
)

PROCESS_MEASURES = [
    "T_data_1_1",
    "T_data_1_2",
    "T_data_1_3",
    "T_data_2_1",
    "T_data_2_2",
    "T_data_3_1",
    "H_data",
    "AH_data",
]

# Stored reading document.
DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("update_time", T.TimestampType()),
        T.StructField("machine", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pression", T.DoubleType()),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]
DOCUMENT_FIELDS = ["machine", "temperature", "humidity", "pression"]
