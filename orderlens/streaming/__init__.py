"""streaming of orderlens."""
