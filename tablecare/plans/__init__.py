"""End-to-end jobs. Each reads a folder of input tables, writes a folder of output tables, and returns a summary."""
