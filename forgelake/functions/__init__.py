"""Column expressions shared by the operators: time, JSON and event helpers."""
