"""DataFrame-in, DataFrame-out reports, rollups and checks."""
