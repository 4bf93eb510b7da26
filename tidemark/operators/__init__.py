"""DataFrame operators: rules, profiling, cleaning, inference, references."""
