"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)

EVENT_LINE = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("publish_ts", TimestampType()),
    StructField("value", StringType()),
])

# Payload keys with a fixed column in the events fact, in column order.
PAYLOAD_FIELDS = ("event_id", "event_type", "test_id", "student_id", "question_id",
                  "session_id", "answer", "is_correct_answer", "attempt_no")
CLIENT_TIME_KEY = "client_ts"

INGESTED_EVENT = StructType([
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("test_id", StringType()),
    StructField("student_id", StringType()),
    StructField("question_id", StringType()),
    StructField("session_id", StringType()),
    StructField("answer", StringType()),
    StructField("is_correct_answer", BooleanType()),
    StructField("attempt_no", IntegerType()),
    StructField("event_time", TimestampType()),
    StructField("extras", MapType(StringType(), StringType())),
    StructField("line_id", LongType()),
    StructField("process_ts", TimestampType()),
])

LANDED_EVENT = StructType([
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("test_id", StringType()),
    StructField("student_id", StringType()),
    StructField("question_id", StringType()),
    StructField("session_id", StringType()),
    StructField("answer", StringType()),
    StructField("is_correct_answer", BooleanType()),
    StructField("attempt_no", IntegerType()),
    StructField("event_time", TimestampType()),
    StructField("process_ts", TimestampType()),
    StructField("session_start_time", TimestampType()),
    StructField("is_late_submission_flag", BooleanType()),
    StructField("error_payload", StringType()),
    StructField("extras", StringType()),
])
LANDED_COLUMNS = tuple(f.name for f in LANDED_EVENT.fields)

SESSION_FACT = StructType([
    StructField("session_id", StringType()),
    StructField("test_id", StringType()),
    StructField("student_id", StringType()),
    StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()),
    StructField("duration_seconds", LongType()),
    StructField("questions_viewed", LongType()),
    StructField("questions_submitted", LongType()),
    StructField("expired", IntegerType()),
    StructField("event_day", DateType()),
])

STUDENT_CHANGE = StructType([
    StructField("change_id", LongType()),
    StructField("student_id", StringType()),
    StructField("name", StringType()),
    StructField("class", StringType()),
    StructField("email", StringType()),
    StructField("changed_at", TimestampType()),
    StructField("source", StringType()),
])

STUDENT_DIM = StructType([
    StructField("student_id", StringType()),
    StructField("name", StringType()),
    StructField("class", StringType()),
    StructField("email", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("is_current", BooleanType()),
])

QUESTION_OPTIONS = ArrayType(StringType())
