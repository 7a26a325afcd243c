"""Graph algorithms over sends, implemented as iterative joins with state in shared storage."""
