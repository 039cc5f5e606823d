"""Jobs over a folder of source tables: reports, end-to-end runs, incremental loads."""
