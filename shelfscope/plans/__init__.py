"""End-to-end plans: the pipeline wiring, the reports and their storage."""
