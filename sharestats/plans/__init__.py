"""End-to-end runs: the reporting run, cleaning, loads and incremental merges."""
