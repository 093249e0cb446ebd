"""NumPy kernels run inside grouped Spark tasks, one series at a time."""
