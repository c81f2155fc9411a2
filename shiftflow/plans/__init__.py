"""Jobs: multi-step plans that write tables, in a safe order, and report."""
