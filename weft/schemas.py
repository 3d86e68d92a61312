"""Declared schemas of every dataset the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

PROFILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("hobby", T.StringType()),
])

FRIENDSHIPS = T.StructType([
    T.StructField("rel_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("since", T.StringType()),
    T.StructField("description", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("access_id", T.LongType()),
    T.StructField("by_who", T.LongType()),
    T.StructField("what_page", T.LongType()),
    T.StructField("access_type", T.StringType()),
    T.StructField("access_time", T.LongType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.DecimalType(12, 2)),
])

TRANSACTIONS = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
])

RECTANGLES = T.StructType([
    T.StructField("rect_id", T.StringType()),
    T.StructField("x1", T.LongType()),
    T.StructField("y1", T.LongType()),
    T.StructField("x2", T.LongType()),
    T.StructField("y2", T.LongType()),
])

CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

NAME = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("aka", T.StringType()),
    T.StructField("last", T.StringType()),
])

RAW_AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("by", T.StringType()),
])

AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("by", T.StringType()),
])

# People as stored: award years are free text.
RAW_PEOPLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("title", T.StringType()),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(T.StringType())),
    T.StructField("awards", T.ArrayType(RAW_AWARD)),
])

# People after loading: award years are integers.
PEOPLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("title", T.StringType()),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(T.StringType())),
    T.StructField("awards", T.ArrayType(AWARD)),
])

TREE_NODES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("children", T.ArrayType(T.StringType())),
])

RECORD_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Flat JSON profile records spread over several lines.
JSON_PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("hobby", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("joined", T.StringType()),
    T.StructField("status", T.BooleanType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("note", T.StringType()),
])

BY_NAME = {
    "profiles": PROFILES,
    "friendships": FRIENDSHIPS,
    "access_log": ACCESS_LOG,
    "customers": CUSTOMERS,
    "transactions": TRANSACTIONS,
    "points": POINTS,
    "rectangles": RECTANGLES,
    "centroids": CENTROIDS,
    "people": RAW_PEOPLE,
    "tree_nodes": TREE_NODES,
    "record_lines": RECORD_LINES,
}
