"""End-to-end jobs that combine operators and models and publish tables to an output directory."""
