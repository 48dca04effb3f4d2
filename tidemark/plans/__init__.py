"""End-to-end jobs built from the operators: extracts, replays, reports."""
