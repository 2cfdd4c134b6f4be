"""Writers: the versioned, commit-logged table store."""
