"""The warehouse, the report and the jobs built from them."""
