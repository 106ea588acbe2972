"""Schemas of the fleet's tables and messages."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("bus_id", T.IntegerType(), False),
    T.StructField("route", T.IntegerType(), False),
    T.StructField("passengers", T.IntegerType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
])
READING_COLUMNS = [f.name for f in READINGS.fields]

SUBMISSIONS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("bus_id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("passengers", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

READING_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("method", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("passengers", T.IntegerType()),
])

# Transport records as a message broker stores them (the Kafka source's columns).
RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

IMAGE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

FRAMES = T.StructType([
    T.StructField("bus_id", T.IntegerType(), False),
    T.StructField("route", T.IntegerType(), False),
    T.StructField("frame_no", T.LongType(), False),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("image", IMAGE),
    T.StructField("error", T.StringType()),
])

DETECTION = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.FloatType()),
    T.StructField("x1", T.FloatType()),
    T.StructField("y1", T.FloatType()),
    T.StructField("x2", T.FloatType()),
    T.StructField("y2", T.FloatType()),
])
DETECTIONS = T.ArrayType(DETECTION)

FRAME_DETECTIONS = T.StructType([
    T.StructField("bus_id", T.IntegerType(), False),
    T.StructField("route", T.IntegerType(), False),
    T.StructField("frame_no", T.LongType(), False),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("detections", DETECTIONS),
    T.StructField("error", T.StringType()),
])
