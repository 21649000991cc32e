"""Load plans: jobs that land files, stage them and update the warehouse."""
