"""End-to-end jobs. Each reads tables from input paths, writes to an output directory, and is safe to rerun."""
