"""Warehouse tables and reports built from the staged reviews, logs and purchases."""
