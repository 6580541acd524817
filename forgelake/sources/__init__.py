"""Storage access for the landing folder, warehouse tables, snapshots and scratch space."""
