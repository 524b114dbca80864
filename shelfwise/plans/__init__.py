"""Business jobs composed from the operators: views, reports, rollups,
dashboard slices, loads, exports and models."""
