"""Sessions, shared folders and other plumbing that the jobs have in common."""
