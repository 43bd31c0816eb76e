"""What every job needs of its surroundings: a session, files, scratch space and threads."""
