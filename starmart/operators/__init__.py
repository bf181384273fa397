"""DataFrame -> DataFrame building blocks."""

from starmart.operators.components import connected_components
from starmart.operators.frames import distinct_values, preview, rename_columns, trim_strings
from starmart.operators.segments import segmented_window
from starmart.operators.surrogate import with_copy_index, with_dense_key

__all__ = ["connected_components", "distinct_values", "preview", "rename_columns",
           "segmented_window", "trim_strings", "with_copy_index", "with_dense_key"]
