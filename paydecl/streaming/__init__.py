"""Jobs that follow data as it arrives."""
