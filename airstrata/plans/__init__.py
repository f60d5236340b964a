"""Jobs that load, refresh and maintain the warehouse."""
