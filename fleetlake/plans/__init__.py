"""Jobs that compose the operators and write to the lake. Each is safe to rerun if interrupted."""
