"""Build, query and update the star schema of sensor recordings."""
