"""Checkpointing, lookup, ranking and filtering utilities that scale to large or skewed inputs."""
