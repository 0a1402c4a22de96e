"""Load plans that build and refresh the warehouse tables."""
