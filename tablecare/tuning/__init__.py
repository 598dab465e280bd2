"""Table profiling, file layout optimization, and the queries that use those layouts."""
