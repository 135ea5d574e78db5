"""Column -> Column helpers built from Spark's JVM-side expressions only."""

from farebox.functions.labels import code_label, prefixed_label
from farebox.functions.money import cents, mean_rounded, missing, nan_to_null
from farebox.functions.names import normalize_column_name, normalized_names
from farebox.functions.rows import fingerprint, minutes_between

__all__ = [
    "cents",
    "code_label",
    "fingerprint",
    "mean_rounded",
    "minutes_between",
    "missing",
    "nan_to_null",
    "normalize_column_name",
    "normalized_names",
    "prefixed_label",
]
