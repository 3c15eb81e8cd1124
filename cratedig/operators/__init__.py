"""Table-level building blocks composed by the reports and jobs."""
