"""Reusable DataFrame patterns for scalable joins, rankings and pairwise computations."""
