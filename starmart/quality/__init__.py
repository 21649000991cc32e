"""Data profiling, validation and audits. These report on data without modifying the warehouse."""
