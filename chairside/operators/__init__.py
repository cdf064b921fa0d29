"""Table operators: type-2 history, insert-only loads, change batches, identity linking."""
