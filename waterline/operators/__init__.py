"""DataFrame-to-DataFrame operators of the meter pipelines."""
