"""Stages and named queries built from the operators."""
