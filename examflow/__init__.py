"""examflow: analytics for the event logs of online multiple-choice tests, on Spark.

The package turns raw message-bus payloads into a de-duplicated events fact,
summarises sessions, questions and tests, flags expired sessions and late
submissions, keeps a type-2 student dimension, joins the star schema and runs
the same logic on Structured Streaming. Every function takes and returns
DataFrames; nothing is collected to the driver.
"""

__all__ = ["session"]
