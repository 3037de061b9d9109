"""Table-building jobs: staging, calendar, dimensions, fact, checks, reports and
the refresh that ties them together."""
