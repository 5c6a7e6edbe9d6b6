"""Input readers, the batch-committed patent store and CSV export."""
