"""Pipeline run history: the run ledger and the step log."""
