"""Row-level operators shared by the table jobs: deduplication, dense keys,
checked joins, load-time constraints and the data-quality check kinds."""
