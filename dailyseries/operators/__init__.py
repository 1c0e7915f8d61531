"""DataFrame-to-DataFrame operators over daily series."""
