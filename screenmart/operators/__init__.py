"""Generic ``DataFrame -> DataFrame`` transformations. They take column names and contain no screening logic."""
