"""Data warehouse: SCD Type 2 dimensions, facts that reference dimension versions, and a denormalized order summary."""
