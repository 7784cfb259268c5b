"""Column-expression helpers shared by batch and streaming operators."""
