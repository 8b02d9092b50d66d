"""The array computations that the operators run inside a task, on one batch of rows at a time."""
