"""Jobs that combine operators and store their results. Each is safe to rerun if interrupted."""
