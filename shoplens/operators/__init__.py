"""DataFrame-to-DataFrame operators of the sales warehouse and its analytics."""
