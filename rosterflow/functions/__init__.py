"""Column-level building blocks: text, arithmetic and type forms."""

from rosterflow.functions.numeric import checked_multiply, scale_column
from rosterflow.functions.text import concat_columns, empty_to_null
from rosterflow.functions.typing import infer_types, column_type_profile

__all__ = [
    "checked_multiply",
    "scale_column",
    "concat_columns",
    "empty_to_null",
    "infer_types",
    "column_type_profile",
]
