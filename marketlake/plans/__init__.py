"""Layer jobs: Bronze landing, Silver cleaning, Gold star schema, refreshes."""
