"""I/O for input tables, published outputs, the shared work directory and incrementally updated tables."""
