"""DataFrame -> DataFrame operators that make up the flight jobs."""
