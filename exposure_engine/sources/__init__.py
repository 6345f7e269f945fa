"""Reading the tracking tables and writing published results and run audits."""
