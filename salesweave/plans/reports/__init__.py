"""Warehouse publishing for silver and gold tables, and the reports that query them."""
