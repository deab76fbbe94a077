"""DataFrame-to-DataFrame operators of the back-office engine."""
