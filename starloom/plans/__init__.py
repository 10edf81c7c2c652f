"""Load plans: batch jobs that populate and refresh the warehouse."""
