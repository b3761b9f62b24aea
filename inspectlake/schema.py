"""The typed citation schema and the column groups the jobs share."""

from pyspark.sql import types as T

# The 26 citation columns in staging order, with their types.
CITATION_FIELDS = [
    ("camis", T.StringType()),
    ("dba", T.StringType()),
    ("boro", T.StringType()),
    ("building", T.StringType()),
    ("street", T.StringType()),
    ("zipcode", T.StringType()),
    ("phone", T.StringType()),
    ("cuisine_description", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("inspection_date", T.TimestampNTZType()),
    ("grade_date", T.TimestampNTZType()),
    ("record_date", T.TimestampNTZType()),
    ("violation_code", T.StringType()),
    ("violation_description", T.StringType()),
    ("critical_flag", T.StringType()),
    ("score", T.DoubleType()),
    ("grade", T.StringType()),
    ("inspection_type", T.StringType()),
    ("action", T.StringType()),
    ("community_board", T.StringType()),
    ("council_district", T.StringType()),
    ("census_tract", T.StringType()),
    ("bin", T.StringType()),
    ("bbl", T.StringType()),
    ("nta", T.StringType()),
]

CITATION_COLUMNS = [name for name, _ in CITATION_FIELDS]
CITATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CITATION_FIELDS])

DOUBLE_COLUMNS = [n for n, t in CITATION_FIELDS if isinstance(t, T.DoubleType)]
TIMESTAMP_COLUMNS = [n for n, t in CITATION_FIELDS if isinstance(t, T.TimestampNTZType)]
STRING_COLUMNS = [n for n, t in CITATION_FIELDS if isinstance(t, T.StringType)]

# An inspection is one (camis, inspection_date, inspection_type); a null type is a value of its own.
INSPECTION_KEY = ["camis", "inspection_date", "inspection_type"]

# A citation inside an inspection, used to track rows across extracts.
CITATION_KEY = ["camis", "inspection_date", "inspection_type", "violation_code"]

# The location dimension is distinct on these 14 columns ...
LOCATION_COLUMNS = [
    "boro", "building", "street", "zipcode", "phone", "latitude", "longitude",
    "community_board", "council_district", "census_tract", "bin", "bbl", "nta", "dba",
]
# ... but the fact table looks locations up by these five.
LOCATION_KEYS = ["boro", "building", "street", "zipcode", "phone"]

# The fact table's columns after its three ids.
FACT_COLUMNS = [
    "camis", "inspection_date", "record_date", "action", "inspection_type",
    "critical_flag", "grade", "grade_date", "score",
]

# Day written on rows of restaurants that were never inspected.
NEVER_INSPECTED_DAY = "1900-01-01"

# Letter grades a restaurant can post; N, Z and P mean not graded or pending.
LETTER_GRADES = ["A", "B", "C"]

# Fixed suffix of snapshot names: year-month-day, unpadded, then this.
SNAPSHOT_SUFFIX = "restaurant_inspection_extract"

RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("row_in_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("record", T.StringType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_day", T.DateType()),
    T.StructField("snapshot_label", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("row_limit", T.LongType()),
    T.StructField("compression", T.StringType()),
    T.StructField("message", T.StringType()),
])
