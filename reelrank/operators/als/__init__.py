"""Explicit-feedback alternating least squares (ALS), implemented as a sequence of Arrow stages.

The ALS in ``pyspark.ml`` supports only 32-bit ids, cannot warm-start from existing factors, and
holds all ratings for an id in one task. Here, users and movies are partitioned into blocks. Each
half-iteration sends every vector once to each block that needs it and solves the blocks
independently. Skewed ids with very many ratings are split into chunks, whose normal equations are
computed separately and then summed.
"""

__all__ = []
