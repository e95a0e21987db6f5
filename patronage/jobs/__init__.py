"""Jobs that read input data and write tables to an output folder."""
