"""End-to-end jobs over a data folder, and the publishing pipeline."""
