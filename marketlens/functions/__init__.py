"""Column expressions used across the jobs. All are built-in Spark SQL functions,
so they run inside whole-stage code generation with no Python per row."""

from marketlens.functions.ids import extract_uuid, hash_key, id_suffix, is_uuid
from marketlens.functions.text import normalize_names, path_levels, serving_key, slice_code
from marketlens.functions.time import calendar_features, epoch_to_timestamp, event_time_parts, nan_to_null, parse_iso_timestamp

__all__ = [
    "extract_uuid", "hash_key", "id_suffix", "is_uuid",
    "normalize_names", "path_levels", "serving_key", "slice_code",
    "calendar_features", "epoch_to_timestamp", "event_time_parts", "nan_to_null", "parse_iso_timestamp",
]
