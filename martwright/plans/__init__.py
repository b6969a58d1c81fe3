"""End-to-end pipelines that load source data into the lake, the run log and the warehouse."""
