"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built only from native
Spark functions, so it stays inside whole-stage code generation.
"""

from flowcase.functions.text import (
    file_name,
    file_stem,
    strip_markup,
    title_filename,
    tree_group,
)
from flowcase.functions.timestamps import iso_offset_utc, iso_or_date_utc, local_time, hours_between

__all__ = [
    "file_name",
    "file_stem",
    "strip_markup",
    "title_filename",
    "tree_group",
    "iso_offset_utc",
    "iso_or_date_utc",
    "local_time",
    "hours_between",
]
