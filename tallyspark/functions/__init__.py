"""Column-expression helpers shared by the sources and plans."""
