"""Column expressions that implement the warehouse's business rules."""
