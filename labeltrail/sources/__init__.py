"""Source table readers and scratch tables for intermediate results."""
