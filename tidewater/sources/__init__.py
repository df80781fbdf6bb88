"""Sources: stored tables, topic records (broker or file replay) and feed pages."""
