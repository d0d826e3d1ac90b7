"""DataFrame-to-DataFrame operators of the workflow."""
