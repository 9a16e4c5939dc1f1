"""Column expressions shared by the operators.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation and run on the executors without Python.
"""

from tidewater.functions.text import (
    java_double_text, java_hash_code, java_split, record_text, utf16_length,
)
from tidewater.functions.time import epoch_day, floor_to, millis_to_timestamp

__all__ = ["epoch_day", "floor_to", "java_double_text", "java_hash_code", "java_split",
           "millis_to_timestamp", "record_text", "utf16_length"]
