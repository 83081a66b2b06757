"""End-to-end batch jobs that read input data and write their results to an output directory."""
