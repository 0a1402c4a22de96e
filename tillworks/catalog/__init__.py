"""Entity resolution jobs that identify catalog items representing the same product."""
