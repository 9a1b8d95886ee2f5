"""Column lists and schemas of the incident data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 text columns of the raw incident feed, in the feed's order.
FEED_COLUMNS = [
    "crimedate",
    "crimetime",
    "crimecode",
    "location",
    "description",
    "insideflag",
    "weapon",
    "post",
    "district",
    "neighborhood",
    "latlon",
    "total",
]

# The 15 columns of a clean incident, in the keyed table's order.
CLEAN_COLUMNS = [
    "id",
    "crimeyear",
    "crimecode",
    "crimedate",
    "crimetime",
    "lat",
    "lon",
    "address",
    "description",
    "insideflag",
    "weapon",
    "post",
    "district",
    "neighborhood",
    "total",
]

KEY_COLUMNS = ["id", "crimeyear"]
# The 13 clean columns that are not part of the key.
VALUE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in KEY_COLUMNS]

_CLEAN_TYPES = {"crimeyear": T.IntegerType(), "lat": T.DoubleType(), "lon": T.DoubleType()}

CLEAN_SCHEMA = T.StructType([T.StructField(c, _CLEAN_TYPES.get(c, T.StringType()), True) for c in CLEAN_COLUMNS])

SCHEDULE_COLUMNS = ["gameno", "gamedate", "opponent", "outcome"]

# Years the keyed table has partitions for: 2010 < crimeyear <= 2016.
KEYED_YEAR_LOW_EXCLUSIVE = 2010
KEYED_YEAR_HIGH_INCLUSIVE = 2016
