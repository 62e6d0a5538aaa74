"""Models and inference for cases the deterministic rules cannot resolve. Results are estimates, not evidence."""
