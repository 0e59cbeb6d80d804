"""General-purpose DataFrame operators used to build pipeline steps and reports."""
