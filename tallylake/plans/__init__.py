"""Batch jobs that chain the operators and write the warehouse layers."""
