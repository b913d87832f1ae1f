"""DataFrame transformations. Operators take and return DataFrames and are independent of storage paths."""
