"""Storage-agnostic table operations that take and return DataFrames."""
