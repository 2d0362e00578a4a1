"""Source tables and data exchange file formats."""
