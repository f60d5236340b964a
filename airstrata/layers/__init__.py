"""Table definitions for each layer, as pure transformations with no I/O."""
