"""Column expressions shared by the operators: time arithmetic, value coercion, keys."""

from examflow.functions.time import (hour_of_day, micros_between, parse_client_time,
                                     seconds_between, utc_date, whole_seconds_between)
from examflow.functions.values import (coerce_bool, is_blank, present, session_key,
                                       text_error_kind)

__all__ = ["hour_of_day", "micros_between", "parse_client_time", "seconds_between",
           "utc_date", "whole_seconds_between", "coerce_bool", "is_blank", "present",
           "session_key", "text_error_kind"]
