"""DataFrame-to-DataFrame operators: profiling, selection, domains, marking, detection, checks."""
