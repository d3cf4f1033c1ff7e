"""What every job needs from the cluster: a session, the file system and scratch space."""
