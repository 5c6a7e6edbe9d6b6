"""DataFrame operators: pages, seeds, positions, resume logic, store views, analyses."""
