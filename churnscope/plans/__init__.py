"""End-to-end jobs over a folder of raw tables: single results, the full
report run, publishing and incremental upkeep of the order fact."""
