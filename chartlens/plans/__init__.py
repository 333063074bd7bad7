"""Analyses and reports built from the operators, one module per theme."""
