"""Writing landed batches and publishing targets."""
