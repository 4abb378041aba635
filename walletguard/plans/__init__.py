"""Feature matrices, boosted-tree training and the end-to-end jobs."""
