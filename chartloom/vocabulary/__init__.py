"""Standard vocabulary support: code mapping, hierarchy traversal, loading and incremental merges."""
