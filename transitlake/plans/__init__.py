"""End-to-end jobs: ingest and export, warehouse loads, validation and reports."""
