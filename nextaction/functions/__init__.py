"""Column-level building blocks shared by every job."""
